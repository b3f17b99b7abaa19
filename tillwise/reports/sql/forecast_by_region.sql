WITH actuals AS (
    SELECT event_time::DATE AS forecast_date, store_id, category, round(sum(revenue), 2) AS revenue
    FROM sales_transactions
    GROUP BY ALL
)
SELECT forecast_date, store_id, region, city, category, model_version,
    sum(predicted_revenue)::DOUBLE AS predicted_revenue, coalesce(max(revenue), 0) AS actual_revenue
FROM sales_forecasts JOIN stores USING (store_id) LEFT JOIN actuals USING (forecast_date, store_id, category)
GROUP BY ALL
