SELECT event_time::DATE AS metric_date, hour(event_time)::INT AS metric_hour, count(*) AS event_count,
    count(*) / 3600 AS events_per_second, min(ingest_lag_seconds) AS min_latency_sec,
    max(ingest_lag_seconds) AS max_latency_sec, avg(ingest_lag_seconds) AS avg_latency_sec,
    round(sum(revenue), 2) AS hourly_revenue, count(DISTINCT store_id) AS active_stores,
    count(DISTINCT product_id) AS active_products,
    100 * count(*) FILTER (ingest_lag_seconds <= 5) / count(*) AS sla_pct_under_5sec
FROM sales_transactions
GROUP BY ALL
