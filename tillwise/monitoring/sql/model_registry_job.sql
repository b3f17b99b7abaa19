WITH versions AS (
    SELECT * FROM ({{completed_runs}})
    WHERE event_time IS NOT NULL AND model_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY event_time DESC, monitor_id DESC) = 1
), replayed AS (
    SELECT *, revenue_r2 = max(revenue_r2) OVER (ORDER BY event_time, monitor_id) AS took_over,
        row_number() OVER (ORDER BY event_time DESC, monitor_id DESC)::INT AS recency_rank
    FROM versions
)
SELECT model_version, event_time AS registered_at, revenue_r2 AS r2_score, mae_value AS mae,
    CASE WHEN recency_rank = (SELECT min(recency_rank) FROM replayed WHERE took_over) THEN 'production'
        WHEN took_over THEN 'archived' ELSE 'registered' END AS status,
    recency_rank
FROM replayed
