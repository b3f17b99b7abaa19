SELECT product_id, product_name, products.category, base_price, region, city, event_time::DATE AS sale_date,
    count(*) AS transactions, sum(units_sold)::BIGINT AS units_sold, round(sum(revenue), 2) AS revenue,
    avg(unit_price) AS avg_price
FROM sales_transactions JOIN stores USING (store_id) JOIN products USING (product_id)
GROUP BY ALL
