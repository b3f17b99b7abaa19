WITH sales AS (
    SELECT *, date_trunc('hour', event_time) AS hour_timestamp,
        count(weather) OVER (PARTITION BY date_trunc('hour', event_time), store_id, category, weather) AS votes
    FROM sales_transactions LEFT JOIN stores USING (store_id)
)
SELECT hour_timestamp, store_id, region, category, sum(revenue) AS total_revenue, count(*) AS order_count,
    avg(revenue) AS avg_order_value, sum(units_sold)::BIGINT AS total_quantity,
    count(DISTINCT product_id) AS unique_products, count(DISTINCT customer_id) AS unique_customers,
    avg(temperature) AS avg_temperature, first(weather ORDER BY votes DESC, weather) AS dominant_weather,
    max(holiday) AS is_holiday, avg(discount) AS avg_discount,
    sum(revenue * coalesce(discount, 0)) AS total_discount_amount,
    sum(revenue) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
FROM sales
GROUP BY ALL
