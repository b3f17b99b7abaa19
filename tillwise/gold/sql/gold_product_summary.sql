SELECT product_id, coalesce(product_name, product_id) AS product_name,
    coalesce(products.category, 'Other') AS category, round(sum(revenue), 2) AS total_revenue,
    coalesce(total_revenue / nullif(sum(total_revenue) OVER (), 0), 0) AS revenue_share, count(*) AS total_orders,
    sum(units_sold)::BIGINT AS total_quantity, avg(unit_price) AS avg_price, avg(revenue) AS avg_order_value,
    count(DISTINCT customer_id) AS unique_buyers, count(DISTINCT store_id) AS stores_sold,
    min(event_time)::DATE AS first_sale_date, max(event_time)::DATE AS last_sale_date,
    (last_sale_date - first_sale_date + 1)::INT AS days_active, total_orders / days_active AS orders_per_day,
    rank() OVER (PARTITION BY coalesce(products.category, 'Other') ORDER BY total_revenue DESC)::INT AS category_rank,
    avg(is_viral::INT) AS viral_rate
FROM sales_transactions LEFT JOIN products USING (product_id)
GROUP BY product_id, products.product_name, products.category
