WITH daily AS (
    SELECT alert_time::DATE AS alert_date, store_id, region, city, alert_type,
        CASE WHEN alert_value > 1000 THEN 'high' WHEN alert_value > 100 THEN 'medium' ELSE 'low' END AS severity,
        count(*) AS alert_count, avg(alert_value) AS avg_value, max(alert_value) AS max_value,
        count(*) FILTER (alert_value > 1000) AS high_value_count
    FROM sales_alerts JOIN stores USING (store_id)
    GROUP BY ALL
)
SELECT *, alert_date = (SELECT max(alert_time)::DATE FROM sales_alerts) AS is_latest_day
FROM daily
