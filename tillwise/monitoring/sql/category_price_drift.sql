WITH prices AS (
    SELECT category, if(event_time::DATE < max(event_time) OVER ()::DATE, unit_price, NULL) AS earlier,
        if(event_time >= max(event_time) OVER () - INTERVAL 1 HOUR, unit_price, NULL) AS lately
    FROM sales_transactions
)
SELECT category, count(earlier) AS baseline_count, count(lately) AS recent_count, avg(earlier) AS baseline_price,
    stddev_samp(earlier) AS baseline_std, avg(lately) AS recent_price,
    (recent_price - baseline_price) / nullif(baseline_std, 0) AS z_score,
    (recent_price - baseline_price) / nullif(baseline_price, 0) * 100 AS pct_change,
    if(abs(z_score) > 2, 'DRIFT', 'OK') AS status
FROM prices
WHERE category IS NOT NULL
GROUP BY category
HAVING baseline_count > 0 AND recent_count > 0
