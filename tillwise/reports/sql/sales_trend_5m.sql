WITH per_product AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, store_id, category, product_id,
        sum(units_sold) AS units, sum(revenue) AS revenue, count(*) AS sales, avg(unit_price) AS price
    FROM sales_transactions
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, store_id, category,
    sum(units)::BIGINT AS total_units, sum(revenue) AS total_revenue, sum(sales)::BIGINT AS total_transactions,
    avg(price) AS avg_price, count(*) AS unique_products
FROM per_product
WHERE window_start >= (SELECT max(event_time) FROM sales_transactions) - INTERVAL 72 HOUR
GROUP BY ALL
