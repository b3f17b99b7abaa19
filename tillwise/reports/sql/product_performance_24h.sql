SELECT product_id, category, count(*) AS total_transactions, sum(units_sold)::BIGINT AS total_units,
    sum(revenue) AS total_revenue, avg(unit_price) AS avg_price, min(unit_price) AS min_price,
    max(unit_price) AS max_price, stddev_samp(revenue) AS revenue_stddev,
    count(DISTINCT store_id) AS stores_selling, min(event_time) AS first_sale, max(event_time) AS last_sale
FROM sales_transactions
WHERE event_time >= (SELECT max(event_time) FROM sales_transactions) - INTERVAL 24 HOUR
GROUP BY ALL
