SELECT event_id, event_time, store_id, product_id, quantity AS units_sold, price AS unit_price, revenue, temperature,
    if(trim(weather, ' ') <> '', lower(weather), 'unknown') AS weather, coalesce(holiday, 0) AS holiday,
    coalesce(category, 'Other') AS category, enqueued_time,
    epoch_us(enqueued_time) // 1000000 - epoch_us(event_time) // 1000000 AS ingest_lag_seconds
FROM ({{readable_sales}}) LEFT JOIN products USING (product_id)
WHERE product_id IS NOT NULL
