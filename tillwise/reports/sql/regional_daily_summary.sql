SELECT region, city, event_time::DATE AS sale_date, count(*) AS total_transactions,
    sum(units_sold)::BIGINT AS total_units, round(sum(revenue), 2) AS total_revenue,
    avg(revenue) AS avg_order_value, count(DISTINCT product_id) AS unique_products,
    count(DISTINCT category) AS unique_categories, avg(temperature) AS avg_temperature
FROM sales_transactions JOIN stores USING (store_id)
GROUP BY ALL
