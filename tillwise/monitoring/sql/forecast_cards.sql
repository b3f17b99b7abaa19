WITH fared AS (
    SELECT sum(predicted_revenue)::DOUBLE AS predicted_revenue,
        avg(accuracy_score) FILTER (actual_revenue > 0) AS avg_accuracy_score
    FROM ({{forecast_accuracy}})
)
SELECT model_version, r2_score, mae, fared.*
FROM fared LEFT JOIN ({{model_registry_job}}) ON status = 'production'
