WITH RECURSIVE dated AS (
    SELECT *, row_number() OVER (ORDER BY event_time, monitor_id) AS id, TRY_CAST(details AS JSON) AS body,
        (event_type IN ('drift_check_ok', 'drift_detected') AND json_type(body) = 'OBJECT') IS TRUE AS is_check
    FROM monitoring_events
    WHERE event_time IS NOT NULL
), documents AS (
    SELECT id, unnest([body, body -> 'metrics']) AS body FROM dated WHERE is_check
), reports AS (
    SELECT id, max(whole) FILTER (key = 'n_samples') AS n_samples, max(number) FILTER (key = 'mae') AS mae,
        max(number) FILTER (key = 'mape') AS mape, max(number) FILTER (key = 'threshold_mae') AS mae_limit
    FROM ({{json_fields}})
    GROUP BY id
), with_past AS (
    SELECT *, max(event_time) FILTER (event_type = 'model_promoted') OVER so_far AS promoted_at,
        list(coalesce(body ->> 'decision', '')) FILTER (event_type = 'retrain_completed') OVER so_far AS decisions
    FROM dated LEFT JOIN reports USING (id)
    WINDOW so_far AS (ORDER BY id)
), judged AS MATERIALIZED (
    SELECT id, monitor_id, event_time, model_version, is_check, event_type = 'model_promoted' AS is_promotion,
        CASE WHEN promoted_at IS NULL THEN 'no_model'
            WHEN promoted_at > event_time - INTERVAL 2 HOUR THEN 'grace_period'
            WHEN coalesce(n_samples, 0) < 10 THEN 'too_few_predictions'
            WHEN decisions[-1] = 'REJECT' AND decisions[-2] = 'REJECT' THEN 'unstable' WHEN mape > 50 THEN 'mape_high'
            WHEN coalesce(mae, 0) > 2 * coalesce(mae_limit, 25) THEN 'mae_high' ELSE 'ok' END AS reason,
        is_check AND reason IN ('unstable', 'mape_high', 'mae_high') AS fails
    FROM with_past
), states AS (
    -- The models after each event. A model is a list of its version, so that a null version is still a model.
    SELECT 0::BIGINT AS id, NULL::VARCHAR[] AS live, NULL::VARCHAR[] AS backup
    UNION ALL
    SELECT j.id, CASE WHEN is_promotion THEN [model_version] WHEN fails THEN coalesce(s.backup, s.live) ELSE s.live END,
        if(is_promotion, s.live, s.backup)
    FROM states s JOIN judged j ON j.id = s.id + 1
)
SELECT monitor_id, event_time AS checked_at, before.live[1] AS checked_version, reason,
    CASE WHEN NOT fails THEN 'none' WHEN before.backup IS NULL THEN 'rollback_failed' ELSE 'rolled_back' END
        AS action_taken,
    after.live[1] AS live_version
FROM judged j JOIN states before ON before.id = j.id - 1 JOIN states after ON after.id = j.id
WHERE is_check
