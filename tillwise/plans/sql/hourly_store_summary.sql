SELECT date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end, store_id,
    count(*) AS total_events, round(sum(revenue), 2) AS total_revenue, avg(unit_price) AS avg_price,
    sum(units_sold)::BIGINT AS total_units, string_agg(DISTINCT category, ',' ORDER BY category) AS category_breakdown
FROM sales_transactions
GROUP BY ALL
