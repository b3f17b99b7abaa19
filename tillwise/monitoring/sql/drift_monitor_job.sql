WITH clock AS (
    SELECT max(event_time) AS as_of FROM sales_transactions
), measured AS (
    SELECT (FROM clock) AS as_of, count(*) AS n_samples, coalesce(avg(forecast_error), 0) AS mae,
        coalesce(avg(forecast_error / nullif(abs(actual_revenue), 0)) * 100, 0) AS mape,
        coalesce(avg(actual_revenue), 0) AS mean_actual,
        EXISTS (FROM monitoring_events WHERE retrain_triggered AND event_time > (FROM clock) - INTERVAL 120 MINUTE)
            AS in_cooldown
    FROM ({{forecast_vs_actual}})
    WHERE predicted_revenue IS NOT NULL AND forecast_datetime >= (FROM clock) - INTERVAL 24 HOUR
)
SELECT *, n_samples >= 24 AND mae > 25 AND NOT in_cooldown AS triggered,
    if(triggered, 'drift_detected', 'drift_check_ok') AS event_type
FROM measured
