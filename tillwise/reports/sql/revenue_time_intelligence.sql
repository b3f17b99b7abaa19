WITH daily AS (
    SELECT event_time::DATE AS d, sum(revenue) AS taken FROM sales_transactions GROUP BY ALL
), calendar AS (
    SELECT *, (calendar_date - INTERVAL 1 MONTH)::DATE AS month_ago FROM ({{sales_calendar}})
), totals AS (
    SELECT calendar_date, year_month, quarter_name, weekday_num, is_weekend,
        round(sum(if(d = calendar_date, taken, 0)), 2) AS revenue,
        round(sum(if(d = calendar_date - 1, taken, 0)), 2) AS revenue_previous_day,
        round(sum(if(d >= date_trunc('month', calendar_date), taken, 0)), 2) AS revenue_mtd,
        round(sum(if(d >= date_trunc('year', calendar_date), taken, 0)), 2) AS revenue_ytd,
        round(sum(if(d BETWEEN date_trunc('month', month_ago) AND month_ago, taken, 0)), 2) AS revenue_prior_month,
        round(sum(if(d > calendar_date - 7, taken, 0)), 2) AS rolling_7d,
        round(sum(if(d > calendar_date - 30, taken, 0)), 2) AS rolling_30d
    FROM calendar JOIN daily ON d <= calendar_date
    GROUP BY ALL
)
SELECT *, (nullif(revenue, 0) - revenue_previous_day) / nullif(revenue_previous_day, 0) AS dod_growth,
    (revenue_mtd - revenue_prior_month) / nullif(revenue_prior_month, 0) AS mom_growth
FROM totals
