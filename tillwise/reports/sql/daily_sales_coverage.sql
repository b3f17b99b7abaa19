SELECT event_time::DATE AS sale_date, count(*) AS tx_count, round(sum(revenue), 2) AS total_revenue,
    min(hour(event_time))::INT AS first_hour, max(hour(event_time))::INT AS last_hour,
    count(DISTINCT store_id) AS active_stores, count(DISTINCT product_id) AS active_products
FROM sales_transactions
GROUP BY ALL
