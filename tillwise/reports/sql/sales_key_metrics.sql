SELECT count(*) AS tx_count, round(coalesce(sum(revenue), 0), 2) AS total_revenue, avg(revenue) AS avg_order_value,
    count(DISTINCT store_id) AS store_count, count(DISTINCT product_id) AS product_count,
    min(event_time)::DATE AS first_date, max(event_time)::DATE AS last_date
FROM sales_transactions
