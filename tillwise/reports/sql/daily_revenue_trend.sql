WITH daily AS (
    SELECT event_time::DATE AS sale_date, store_id, category, round(sum(revenue), 2) AS total_revenue,
        count(*) AS total_orders, avg(revenue) AS avg_order_value
    FROM sales_transactions
    GROUP BY ALL
)
SELECT *, lag(total_revenue) OVER (PARTITION BY store_id, category ORDER BY sale_date) AS prev_day_revenue,
    CASE WHEN prev_day_revenue > 0 THEN (total_revenue - prev_day_revenue) / prev_day_revenue * 100
        END AS dod_growth_pct
FROM daily
