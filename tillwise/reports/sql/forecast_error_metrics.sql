WITH due AS (
    SELECT model_version, actual_revenue AS y, abs(predicted_revenue - actual_revenue) AS e
    FROM ({{forecast_vs_actual}})
    WHERE predicted_revenue IS NOT NULL AND forecast_datetime <= (SELECT max(event_time) FROM sales_transactions)
)
SELECT model_version, count(*) AS n_samples, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) END AS r2,
    coalesce(100 * avg(e / nullif(abs(y), 0)), 0) AS mape_nonzero, 100 * avg(e / greatest(y, 1)) AS mape_floor,
    coalesce(100 * avg(CASE WHEN y > 0 THEN e / y END), 0) AS mape_positive,
    coalesce(avg(e / nullif(y, 0)), 0) AS mape_ratio
FROM due
GROUP BY model_version
