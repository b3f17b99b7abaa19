SELECT event_time::DATE AS sale_date, hour(event_time)::INT AS sale_hour, day(event_time)::INT AS day_of_month,
    month(event_time)::INT AS sale_month, (isodow(event_time) >= 6)::INT AS is_weekend, store_id, product_id,
    category, avg(temperature) AS temperature,
    max(if(lower(weather) IN ('rain', 'rainy', 'storm', 'stormy'), 1, 0)) AS is_rainy, max(holiday) AS holiday,
    sum(units_sold)::BIGINT AS quantity, sum(revenue) AS revenue
FROM sales_transactions
WHERE event_time >= (SELECT max(event_time) FROM sales_transactions) - INTERVAL 2160 HOUR
GROUP BY ALL
