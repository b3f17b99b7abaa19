WITH hourly AS (
    SELECT *, max(hour_timestamp::DATE) OVER () - hour_timestamp::DATE AS days_back FROM ({{gold_hourly_summary}})
), totals AS (
    SELECT region, round(sum(total_revenue), 2) AS revenue_total, sum(order_count) AS orders,
        nullif(round(sum(if(days_back = 0, total_revenue, 0)), 2), 0)
            / nullif(round(sum(if(days_back = 1, total_revenue, 0)), 2), 0) - 1 AS growth,
        sum(total_discount_amount) AS total_discounts, avg(avg_discount) AS avg_discount_rate,
        round(sum(if(is_holiday = 1, total_revenue, 0)), 2) AS revenue_holiday,
        round(sum(if(is_holiday = 0, total_revenue, 0)), 2) AS revenue_non_holiday,
        sum(if(days_back < 30, total_revenue, 0)) / 43200 AS revenue_per_minute,
        sum(if(days_back < 30, order_count, 0)) / 43200 AS orders_per_minute
    FROM hourly
    GROUP BY region
)
SELECT region, revenue_total,
    CASE WHEN revenue_total >= 1e6 THEN format('${:,.2f}M', revenue_total / 1e6)
        WHEN revenue_total >= 1e3 THEN format('${:,.1f}K', revenue_total / 1e3)
        ELSE if(revenue_total < 0, '-', '') || format('${:,.2f}', abs(revenue_total)) END AS revenue_text,
    CASE WHEN revenue_total / orders >= 200 THEN '#2ECC71' WHEN revenue_total / orders >= 100 THEN '#F39C12'
        ELSE '#E74C3C' END AS order_value_colour,
    coalesce(CASE WHEN growth > 0.05 THEN '▲' WHEN growth < -0.05 THEN '▼' ELSE '►' END
        || format(' {:.1f}%', growth * 100), '--') AS dod_text,
    total_discounts, avg_discount_rate, revenue_holiday, revenue_non_holiday, revenue_per_minute,
    orders_per_minute
FROM totals
