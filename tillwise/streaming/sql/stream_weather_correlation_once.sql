WITH sold AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS start, store_id, sum(revenue) AS total_revenue,
        sum(quantity)::BIGINT AS total_units, count(*) AS tx_count
    FROM ({{readable_sales}})
    GROUP BY ALL
), readings AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, weather_time) AS start,
        count(*) OVER (PARTITION BY start, store_id, weather) AS votes
    FROM ({{weather_stream_store_job}})
), conditions AS (
    SELECT start, store_id, first(weather ORDER BY votes DESC, weather) AS weather, avg(temperature) AS avg_temperature
    FROM readings
    GROUP BY ALL
), market AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, stock_time) AS start, avg(stock_price) AS avg_stock_price
    FROM ({{stock_stream_store_job}})
    GROUP BY ALL
)
SELECT start + INTERVAL 15 MINUTE AS window_end, store_id, weather, avg_temperature, avg_stock_price, total_revenue,
    total_units, tx_count, {{correlation_signal}} AS correlation_signal
FROM sold LEFT JOIN conditions USING (start, store_id) LEFT JOIN market USING (start)
