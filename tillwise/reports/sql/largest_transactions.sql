SELECT row_number() OVER (ORDER BY revenue DESC, txn_id)::INT AS list_position, txn_id, revenue, store_id, category
FROM sales_transactions
WHERE revenue > 10
QUALIFY list_position <= 100
