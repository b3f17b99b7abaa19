SELECT date_trunc('minute', event_time) + to_minutes(age) AS window_end, store_id,
    round(sum(if(age <= 5, revenue, 0)), 2) AS revenue_5m, round(sum(if(age > 5, revenue, 0)), 2) AS prev_revenue_5m,
    revenue_5m / prev_revenue_5m AS growth_ratio
FROM (SELECT event_time, store_id, revenue, unnest(range(1, 11)) AS age FROM sales_transactions)
GROUP BY 1, 2
HAVING prev_revenue_5m > 0 AND revenue_5m > 2 * prev_revenue_5m
