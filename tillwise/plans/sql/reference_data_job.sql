SELECT 'products' AS lookup, product_id AS item, product_name AS label, category, base_price FROM products
UNION BY NAME
SELECT 'regions' AS lookup, region AS item FROM stores
UNION BY NAME
SELECT 'segments' AS lookup, customer_segment AS item, item IN ('Premium', 'VIP') AS flag
FROM sales_transactions WHERE item IS NOT NULL
UNION BY NAME
SELECT 'payments' AS lookup, payment_method AS item, item <> 'Cash' AS flag
FROM sales_transactions WHERE item IS NOT NULL
