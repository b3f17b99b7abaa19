SELECT store_id, event_time::DATE AS sale_date, hour(event_time)::INT AS sale_hour, count(*) AS transactions,
    sum(units_sold)::BIGINT AS units_sold, sum(revenue) AS revenue, avg(unit_price) AS avg_price,
    count(DISTINCT product_id) AS unique_products, count(DISTINCT category) AS unique_categories,
    avg(temperature) AS avg_temperature, count(*) FILTER (holiday = 1) AS holiday_transactions
FROM sales_transactions
WHERE event_time >= (SELECT max(event_time) FROM sales_transactions) - INTERVAL 168 HOUR
GROUP BY ALL
