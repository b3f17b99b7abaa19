WITH versions AS (
    SELECT * FROM ({{completed_runs}})
    WHERE has_record AND event_time IS NOT NULL AND model_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY event_time DESC, monitor_id DESC) = 1
), pairs AS (
    SELECT lag(model_version) OVER in_order AS version_a, model_version AS version_b, metric,
        lag(numbers[metric]) OVER in_order AS a, numbers[metric] AS b
    FROM (SELECT *, unnest(['new_r2', 'revenue_r2', 'quantity_r2', 'new_mae']) AS metric FROM versions)
    WINDOW in_order AS (PARTITION BY metric ORDER BY event_time, monitor_id)
)
SELECT version_a, version_b, metric, coalesce(a, 0) AS value_a, coalesce(b, 0) AS value_b,
    round(value_b - value_a, 6) AS diff, if(if(metric LIKE '%r2%', diff > 0, diff < 0), version_b, version_a) AS winner
FROM pairs
WHERE version_a IS NOT NULL AND coalesce(a, b) IS NOT NULL
