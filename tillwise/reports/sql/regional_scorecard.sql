WITH sold AS (
    SELECT region, count(txn_id) AS order_total, coalesce(sum(revenue), 0) AS revenue_total
    FROM stores LEFT JOIN sales_transactions USING (store_id)
    GROUP BY region
), alerted AS (
    SELECT region, count(alert_id) AS alert_count, count(*) FILTER (alert_value > 100) AS alerts_over_100,
        count(*) FILTER (alert_value > 500) AS alerts_over_500,
        count(*) FILTER (alert_value > 1000) AS alerts_over_1000,
        count(*) FILTER (alert_time::DATE = (SELECT max(alert_time)::DATE FROM sales_alerts)) AS alerts_latest_day,
        avg(alert_value) AS avg_alert_value
    FROM stores LEFT JOIN sales_alerts USING (store_id)
    GROUP BY region
), predicted AS (
    SELECT region, count(forecast_id) AS forecast_count,
        coalesce(sum(predicted_revenue), 0)::DOUBLE AS predicted_revenue,
        avg(predicted_revenue) AS avg_predicted_revenue
    FROM stores LEFT JOIN sales_forecasts USING (store_id)
    GROUP BY region
)
SELECT *
FROM (SELECT region, count(*) AS store_count FROM stores GROUP BY region)
    JOIN sold USING (region) JOIN alerted USING (region) JOIN predicted USING (region)
