WITH entries AS (
    SELECT 'alerts' AS feed, 1 AS length, alert_id AS row_id, alert_time AS happened_at, alert_type AS label
    FROM sales_alerts
    UNION ALL
    SELECT 'monitoring', 50, monitor_id, event_time, event_type FROM monitoring_events WHERE event_time IS NOT NULL
    UNION ALL
    SELECT 'access', 20, request_id, received_at, outcome FROM api_requests WHERE starts_with(endpoint, '/report/')
)
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY happened_at DESC, row_id DESC)::INT AS list_position,
    row_id, happened_at, strftime(happened_at + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS local_time, label
FROM entries
QUALIFY list_position <= length
