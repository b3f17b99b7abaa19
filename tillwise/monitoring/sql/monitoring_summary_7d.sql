SELECT event_type, count(*) AS event_count, avg(mae_value) AS avg_mae, max(mae_value) AS max_mae,
    max(event_time) AS last_event_time, sum(retrain_triggered::INT)::BIGINT AS total_retrains,
    count(*) FILTER (mae_value > threshold) AS over_threshold,
    count(*) FILTER (mae_value <= threshold AND mae_value > 0.8 * threshold) AS near_threshold
FROM monitoring_events
WHERE event_time >= (SELECT max(event_time) FROM monitoring_events) - INTERVAL 168 HOUR
GROUP BY event_type
