SELECT pushed_at, store_id, category, product_id, count(*) AS transaction_count,
    round(sum(revenue), 2) AS total_revenue, sum(units_sold)::BIGINT AS total_units, avg(unit_price) AS avg_price,
    avg(temperature) AS avg_temperature
FROM (SELECT *, max(event_time) OVER () AS pushed_at FROM sales_transactions)
WHERE event_time >= pushed_at - INTERVAL 5 MINUTE
GROUP BY ALL
ORDER BY total_revenue DESC, store_id, product_id, category NULLS FIRST
LIMIT 100
