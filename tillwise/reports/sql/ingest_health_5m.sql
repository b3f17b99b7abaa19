SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS time_bucket, count(*) AS events_processed,
    avg(abs(ingest_lag_seconds)) AS avg_latency_seconds, max(abs(ingest_lag_seconds)) AS max_latency_seconds,
    min(abs(ingest_lag_seconds)) AS min_latency_seconds, count(DISTINCT store_id) AS active_stores,
    count(DISTINCT product_id) AS active_products, count(DISTINCT category) AS active_categories,
    sum(revenue) AS total_revenue,
    CASE WHEN avg_latency_seconds < 5 THEN 'Healthy' WHEN avg_latency_seconds < 15 THEN 'Warning'
        ELSE 'Critical' END AS health_status
FROM sales_transactions
WHERE event_time >= (SELECT max(event_time) FROM sales_transactions) - INTERVAL 24 HOUR
GROUP BY 1
