WITH clock AS (
    SELECT max(event_time) FROM sales_transactions
), measured (kpi, item, measure, units, price, moment) AS (
    SELECT 'snapshot', 'all', revenue, units_sold, unit_price, event_time
    FROM sales_transactions WHERE event_time >= (FROM clock) - INTERVAL 60 MINUTE
    UNION ALL SELECT 'top_stores', store_id, revenue, units_sold, unit_price, event_time
    FROM sales_transactions WHERE event_time >= (FROM clock) - INTERVAL 24 HOUR
    UNION ALL SELECT 'alerts', alert_type, alert_value, NULL, NULL, alert_time
    FROM sales_alerts WHERE alert_time >= (FROM clock) - INTERVAL 24 HOUR
    UNION ALL SELECT 'forecast', 'all', forecast_error, NULL, NULL, forecast_datetime
    FROM ({{forecast_vs_actual}}) WHERE forecast_datetime >= (FROM clock) - INTERVAL 48 HOUR
    UNION ALL VALUES ('forecast', 'all', NULL, NULL, NULL, NULL), ('snapshot', 'all', NULL, 0, NULL, NULL)
)
SELECT kpi, item, count(moment) AS row_count, coalesce(sum(measure), 0) AS total,
    coalesce(avg(measure), 0) AS average, coalesce(max(measure), 0) AS maximum, sum(units)::BIGINT AS total_units,
    coalesce(avg(price), sum(units) * 0) AS avg_unit_price, min(moment) AS first_time, max(moment) AS last_time
FROM measured
GROUP BY kpi, item
QUALIFY kpi <> 'top_stores' OR row_number() OVER (PARTITION BY kpi ORDER BY round(total, 2) DESC, item) <= 5
