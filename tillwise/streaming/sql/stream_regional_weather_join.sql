SELECT event_id, sale.store_id, stores.region, event_time AS sales_time, revenue, weather_time, reading.temperature,
    reading.weather
FROM ({{readable_sales}}) AS sale
    LEFT JOIN stores ON stores.store_id = sale.store_id
    LEFT JOIN ({{weather_stream_store_job}}) AS reading
        ON reading.store_id = stores.region AND weather_time BETWEEN event_time AND event_time + INTERVAL 15 MINUTE
