SELECT time_bucket(INTERVAL 5 MINUTE, enqueued_time) AS window_start, partition_id, count(*) AS messages,
    count(*) - count(event_time) AS untimed_messages, count(*) FILTER (event_time < floor_time) AS late_messages,
    avg(latency) AS avg_latency_seconds, max(latency) AS max_latency_seconds,
    CASE WHEN avg(latency) < 5 THEN 'Healthy' WHEN avg(latency) < 15 THEN 'Warning' ELSE 'Critical' END AS health_status
FROM (
    SELECT *, abs(epoch_us(enqueued_time) // 1000000 - epoch_us(event_time) // 1000000) AS latency
    FROM ({{message_fields}})
)
GROUP BY 1, 2
