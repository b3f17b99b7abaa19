SELECT region, store_id, count(*) AS tx_count, round(sum(revenue), 2) AS total_revenue,
    count(DISTINCT product_id) AS unique_products
FROM sales_transactions JOIN stores USING (store_id)
GROUP BY ALL
