WITH dated AS (
    SELECT *, row_number() OVER (ORDER BY event_time DESC, monitor_id DESC) AS id, TRY_CAST(details AS JSON) AS body
    FROM monitoring_events
    WHERE event_time IS NOT NULL
), documents AS (
    SELECT id, unnest([body, body -> 'metrics']) AS body
    FROM (
        SELECT * FROM dated
        WHERE event_type IN ('drift_check_ok', 'drift_detected') AND json_type(body) = 'OBJECT'
        ORDER BY id LIMIT 1
    )
), report AS (
    SELECT coalesce(max(whole) FILTER (key = 'n_samples'), 0) AS n_samples,
        coalesce(max(number) FILTER (key = 'mae'), 0) AS mae, coalesce(max(number) FILTER (key = 'mape'), 0) AS mape,
        coalesce(max(number) FILTER (key = 'threshold_mae'), 25) AS threshold
    FROM ({{json_fields}})
    HAVING EXISTS (FROM documents)
), live AS (
    SELECT model_version, event_time AS promoted_at FROM dated WHERE event_type = 'model_promoted' ORDER BY id LIMIT 1
), last_runs AS (
    SELECT count(*) FILTER ((body ->> 'decision') = 'REJECT') AS rejections,
        (SELECT max(event_time) FROM dated) AS latest
    FROM (SELECT * FROM dated WHERE event_type = 'retrain_completed' ORDER BY id LIMIT 2)
)
SELECT model_version, report.*,
    CASE WHEN promoted_at IS NULL THEN 'no_model' WHEN promoted_at > latest - INTERVAL 2 HOUR THEN 'grace_period'
        WHEN n_samples IS NULL THEN 'no_report' WHEN n_samples < 10 THEN 'too_few_predictions'
        WHEN rejections = 2 THEN 'unstable' WHEN mape > 50 THEN 'mape_high'
        WHEN mae > 2 * threshold THEN 'mae_high' ELSE 'ok' END AS reason,
    reason NOT IN ('unstable', 'mape_high', 'mae_high') AS healthy, if(healthy, 'none', 'rollback') AS action_taken
FROM last_runs POSITIONAL JOIN live POSITIONAL JOIN report
