WITH actuals AS (
    SELECT event_time::DATE AS forecast_date, hour(event_time)::INT AS forecast_hour, store_id, category,
        sum(units_sold) AS units, round(sum(revenue), 2) AS revenue
    FROM sales_transactions
    GROUP BY ALL
)
SELECT forecast_id, forecast_date, forecast_hour,
    forecast_date::TIMESTAMPTZ + to_hours(coalesce(forecast_hour, 0)) AS forecast_datetime, store_id, category,
    predicted_quantity, predicted_revenue, confidence_lower, confidence_upper,
    coalesce(units, 0)::BIGINT AS actual_quantity, coalesce(revenue, 0) AS actual_revenue,
    round(abs(predicted_revenue - actual_revenue), 2) AS forecast_error, model_version
FROM sales_forecasts LEFT JOIN actuals USING (forecast_date, forecast_hour, store_id, category)
