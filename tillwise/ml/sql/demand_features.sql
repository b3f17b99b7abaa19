SELECT txn_id, hour(event_time)::INT AS sale_hour, day(event_time)::INT AS day_of_month,
    month(event_time)::INT AS sale_month, (isodow(event_time) >= 6)::INT AS is_weekend,
    round(sin(2 * pi() * sale_hour / 24), 6) AS hour_sin, round(cos(2 * pi() * sale_hour / 24), 6) AS hour_cos,
    round(sin(2 * pi() * sale_month / 12), 6) AS month_sin, round(cos(2 * pi() * sale_month / 12), 6) AS month_cos,
    dense_rank() OVER (ORDER BY store_id)::INT - 1 AS store_code,
    dense_rank() OVER (ORDER BY product_id)::INT - 1 AS product_code,
    if(category IS NULL, -1, dense_rank() OVER (ORDER BY category NULLS LAST)::INT - 1) AS category_code,
    coalesce(temperature, 25) AS temperature,
    if(lower(weather) IN ('rain', 'rainy', 'storm', 'stormy'), 1, 0) AS is_rainy, holiday, units_sold AS quantity,
    revenue
FROM sales_transactions
