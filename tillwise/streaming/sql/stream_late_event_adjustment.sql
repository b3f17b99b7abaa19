SELECT event_id, store_id, event_time,
    greatest(floor_time, max(floor_time) OVER earlier - INTERVAL 50 SECOND) AS adjusted_time,
    CASE WHEN adjusted_time > floor_time THEN 'out_of_order' WHEN adjusted_time > event_time THEN 'late'
        ELSE 'none' END AS adjustment
FROM ({{message_fields}})
WHERE store_id IS NOT NULL AND event_time IS NOT NULL
WINDOW earlier AS (
    PARTITION BY store_id ORDER BY enqueued_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
