SELECT time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end, sale.store_id, reading.weather,
    avg(reading.temperature) AS avg_temperature, avg(stock_price) AS avg_stock_price,
    max(stock_symbol) AS stock_symbol, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_units,
    count(*) AS tx_count, avg(price) AS avg_unit_price, {{correlation_signal}} AS correlation_signal
FROM ({{readable_sales}}) AS sale
    LEFT JOIN ({{weather_stream_store_job}}) AS reading
        ON reading.store_id = sale.store_id AND weather_time BETWEEN event_time AND event_time + INTERVAL 15 MINUTE
    LEFT JOIN ({{stock_stream_store_job}}) ON stock_time BETWEEN event_time AND event_time + INTERVAL 15 MINUTE
GROUP BY 1, 2, 3
