SELECT forecast_id, forecast_date, forecast_hour,
    forecast_date::TIMESTAMPTZ + to_hours(coalesce(forecast_hour, 0)) AS forecast_datetime,
    store_id, product_id, category, predicted_revenue, model_version
FROM sales_forecasts
WHERE (forecast_date < (SELECT max(event_time) FROM sales_transactions)::DATE - 7) IS NOT TRUE
