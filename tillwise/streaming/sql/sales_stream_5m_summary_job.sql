WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, floor_time) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
        store_id, product_id, coalesce(category, 'Other') AS category, sum(quantity)::BIGINT AS units_sold,
        sum(revenue) AS revenue, avg(price) AS avg_price, count(*) AS tx_count
    FROM ({{readable_sales}}) LEFT JOIN products USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    if(lag(window_end) OVER series >= window_end - INTERVAL 1 HOUR, lag(revenue) OVER series, 0) AS prev_5m_revenue,
    round(revenue - prev_5m_revenue, 6) AS revenue_delta_5m,
    (sum(units_sold) OVER (series RANGE INTERVAL 10 MINUTE PRECEDING))::BIGINT AS rolling_15m_units,
    sum(revenue) OVER (series RANGE INTERVAL 10 MINUTE PRECEDING) AS rolling_15m_revenue
FROM windows
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY window_start)
