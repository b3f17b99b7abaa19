SELECT event_id, event_time, upper(trim(store_id, ' ')) AS store_id, upper(trim(product_id, ' ')) AS product_id,
    quantity, round(price::DECIMAL(24, 10), 2)::DOUBLE AS price,
    round(quantity::INT * price::DECIMAL(24, 10), 2)::DOUBLE AS revenue, coalesce(temperature, 0) AS temperature,
    coalesce(lower(weather), 'unknown') AS weather, coalesce(holiday, 0) AS holiday
FROM ({{judged_messages}})
WHERE reason = 'ok'
