SELECT store_id, count(*) AS forecast_count, avg(predicted_revenue) AS avg_predicted_revenue,
    avg(actual_revenue) AS avg_actual_revenue, avg(forecast_error) AS mae
FROM ({{forecast_vs_actual}})
GROUP BY store_id
