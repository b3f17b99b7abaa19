WITH hourly AS (
    SELECT event_time::DATE AS forecast_date, hour(event_time)::INT AS forecast_hour, store_id, product_id,
        sum(revenue) AS hour_revenue
    FROM sales_transactions
    GROUP BY ALL
), daily AS (
    SELECT forecast_date, store_id, product_id, sum(hour_revenue) AS day_revenue FROM hourly GROUP BY ALL
)
SELECT forecast_id, forecast_date, forecast_hour, store_id, product_id, predicted_revenue, model_version,
    round(coalesce(hour_revenue, 0), 2) AS actual_revenue, round(coalesce(day_revenue, 0), 2) AS day_actual_revenue,
    round(abs(predicted_revenue - actual_revenue), 2) AS absolute_error,
    absolute_error / nullif(actual_revenue, 0) * 100 AS pct_error,
    CASE WHEN actual_revenue = 0 THEN NULL WHEN absolute_error >= actual_revenue THEN 0
        ELSE 1 - absolute_error / actual_revenue END AS accuracy_score,
    CASE WHEN actual_revenue BETWEEN confidence_lower AND confidence_upper THEN 1 ELSE 0 END AS within_confidence
FROM sales_forecasts
    LEFT JOIN hourly USING (forecast_date, forecast_hour, store_id, product_id)
    LEFT JOIN daily USING (forecast_date, store_id, product_id)
