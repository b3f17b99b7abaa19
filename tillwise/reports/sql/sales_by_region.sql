SELECT txn_id, event_time, event_time::DATE AS sale_date, hour(event_time)::INT AS sale_hour, store_id, store_name,
    region, city, province, store_type, product_id, category, units_sold, unit_price, revenue, temperature,
    weather, holiday
FROM sales_transactions JOIN stores USING (store_id)
