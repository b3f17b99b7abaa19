SELECT count(*) AS retrain_count, count(*) FILTER (decision = 'PROMOTE') AS promoted_count,
    avg(duration_sec) AS avg_duration_sec, max(revenue_r2) AS best_revenue_r2,
    max(run_time) FILTER (recency_rank = 1) AS last_run_time, max(decision) FILTER (recency_rank = 1) AS last_decision,
    max(revenue_r2) FILTER (recency_rank = 1) AS last_revenue_r2,
    (SELECT max(event_time) FROM monitoring_events WHERE event_type IN ('drift_check_ok', 'drift_detected'))
        AS last_drift_check
FROM ({{retrain_history}})
