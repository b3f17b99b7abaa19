WITH components AS (
    SELECT 'sales_events' AS component, count(*) AS row_count, max(enqueued_time) AS last_seen FROM sales_events
    UNION ALL SELECT 'weather_events', count(*), max(enqueued_time) FROM weather_events
    UNION ALL SELECT 'stock_events', count(*), max(enqueued_time) FROM stock_events
    UNION ALL SELECT 'sales_transactions', count(*), max(event_time) FROM sales_transactions
    UNION ALL SELECT 'sales_forecasts', count(*), max(created_at) FROM sales_forecasts
    UNION ALL SELECT 'monitoring_events', count(*), max(event_time) FROM monitoring_events
    UNION ALL SELECT 'api_requests', count(*), max(received_at) FROM api_requests
), judged AS (
    SELECT *, (last_seen >= max(last_seen) OVER () - INTERVAL 24 HOUR) IS TRUE AS healthy
    FROM components
)
SELECT *, CASE WHEN bool_and(healthy) OVER () THEN 'HEALTHY' ELSE 'DEGRADED' END AS overall
FROM judged
