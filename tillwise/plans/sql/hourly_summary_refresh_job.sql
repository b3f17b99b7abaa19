SELECT date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end, store_id,
    product_id, category, sum(units_sold)::BIGINT AS units_sold, sum(revenue) AS revenue,
    avg(unit_price) AS avg_price, count(*) AS tx_count
FROM sales_transactions
GROUP BY ALL
