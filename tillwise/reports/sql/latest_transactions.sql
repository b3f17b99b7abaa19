SELECT row_number() OVER (ORDER BY event_time DESC, txn_id DESC)::INT AS list_position, txn_id, event_time,
    store_id, product_id, category, units_sold, unit_price, revenue, temperature, weather, holiday
FROM sales_transactions
QUALIFY list_position <= 1000
