WITH by_region AS (
    SELECT *, unnest(if(region IS NULL, [NULL], [NULL, region])) AS region_choice,
        (SELECT max(event_time)::DATE FROM sales_transactions) - event_time::DATE AS days_back
    FROM sales_transactions LEFT JOIN stores USING (store_id)
), totals AS (
    SELECT region_choice, category_choice, round(sum(revenue), 2) AS revenue_total, count(*) AS order_total,
        sum(units_sold)::BIGINT AS units_sold, count(DISTINCT customer_id) AS distinct_customers,
        count(DISTINCT (date_trunc('hour', event_time), store_id, category, customer_id))
            FILTER (customer_id IS NOT NULL) AS active_customers,
        round(sum(if(days_back = 0, revenue, 0)), 2) AS revenue_latest_day,
        round(sum(if(days_back = 1, revenue, 0)), 2) AS revenue_previous_day,
        round(sum(if(holiday = 1, revenue, 0)), 2) AS festive, round(sum(if(holiday = 0, revenue, 0)), 2) AS ordinary
    FROM (SELECT *, unnest(if(category IS NULL, [NULL], [NULL, category])) AS category_choice FROM by_region)
    GROUP BY ALL
)
SELECT region_choice AS region, category_choice AS category, revenue_total, order_total, units_sold,
    revenue_total / order_total AS avg_order_value, distinct_customers, active_customers,
    coalesce(revenue_total / nullif(active_customers, 0), 0) AS revenue_per_customer,
    revenue_latest_day, revenue_previous_day,
    (nullif(revenue_latest_day, 0) - revenue_previous_day) / nullif(revenue_previous_day, 0) AS dod_growth,
    (festive - ordinary) / nullif(ordinary, 0) AS holiday_uplift, revenue_total / 1000000 AS revenue_vs_target
FROM totals
