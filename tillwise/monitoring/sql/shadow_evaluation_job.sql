WITH pairs AS (
    SELECT primary_pred.revenue AS live, shadow_pred.revenue AS trial FROM api_requests WHERE live + trial IS NOT NULL
)
SELECT (SELECT count(*) FROM pairs) AS total_predictions, avg(live) AS primary_mean, avg(trial) AS shadow_mean,
    stddev_pop(live) AS primary_std, stddev_pop(trial) AS shadow_std, avg(abs(live - trial)) AS mean_abs_diff,
    max(abs(live - trial)) AS max_abs_diff, if(primary_std * shadow_std = 0, 1, corr(live, trial)) AS correlation,
    CASE WHEN count(*) = 0 THEN 'INSUFFICIENT_DATA'
        WHEN correlation > 0.95 AND mean_abs_diff < 0.1 * primary_mean THEN 'PROMOTE_SHADOW'
        WHEN correlation < 0.7 OR mean_abs_diff > 0.3 * primary_mean THEN 'REJECT_SHADOW'
        ELSE 'EXTEND_TESTING' END AS decision
FROM pairs
WHERE (SELECT count(*) FROM pairs) >= 50
