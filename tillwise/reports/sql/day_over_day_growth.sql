WITH scoped AS (
    SELECT 'region' AS scope, region, event_time, revenue, units_sold
    FROM sales_transactions JOIN stores USING (store_id)
    UNION ALL
    SELECT 'overall', NULL, event_time, revenue, units_sold FROM sales_transactions
), daily AS (
    SELECT scope, region, event_time::DATE AS sale_date, round(sum(revenue), 2) AS daily_revenue,
        sum(units_sold)::BIGINT AS daily_quantity, count(*) AS daily_orders
    FROM scoped
    GROUP BY ALL
)
SELECT *, lag(sale_date) OVER by_date AS prev_date, lag(daily_revenue) OVER by_date AS prev_revenue,
    (daily_revenue - prev_revenue) / prev_revenue * 100 AS dod_growth_pct,
    row_number() OVER (PARTITION BY scope, region ORDER BY sale_date DESC)::INT AS date_rank
FROM daily
WHERE daily_revenue > 100
WINDOW by_date AS (PARTITION BY scope, region ORDER BY sale_date)
