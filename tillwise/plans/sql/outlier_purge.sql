SELECT txn_id, event_time, store_id, product_id, revenue
FROM sales_transactions
WHERE units_sold = 1 AND revenue >= 5 AND product_id NOT IN (SELECT product_id FROM products WHERE base_price > 4)
