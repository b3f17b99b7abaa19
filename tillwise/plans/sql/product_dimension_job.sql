SELECT product_id, coalesce(product_name, 'Product ' || product_id) AS product_name,
    coalesce(first(sale.category ORDER BY votes DESC, sale.category), 'Other') AS category,
    avg(unit_price) AS base_price, products.product_name IS NOT NULL AS is_listed
FROM (SELECT *, count(category) OVER (PARTITION BY product_id, category) AS votes FROM sales_transactions) AS sale
    LEFT JOIN products USING (product_id)
GROUP BY product_id, products.product_name
