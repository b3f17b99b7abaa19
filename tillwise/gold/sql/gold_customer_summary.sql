WITH sales AS (
    SELECT *, count(payment_method) OVER (PARTITION BY customer_id, payment_method) AS votes
    FROM sales_transactions LEFT JOIN stores USING (store_id)
    WHERE customer_id IS NOT NULL
), customers AS (
    SELECT customer_id, first(customer_segment ORDER BY event_time DESC, txn_id DESC) AS customer_segment,
        first(region ORDER BY event_time DESC, txn_id DESC) AS region, round(sum(revenue), 2) AS total_spent,
        count(*) AS total_orders, avg(revenue) AS avg_order_value, sum(units_sold)::BIGINT AS total_items,
        min(event_time)::DATE AS first_purchase_date, max(event_time)::DATE AS last_purchase_date,
        (last_purchase_date - first_purchase_date)::INT AS tenure_days,
        total_orders / (tenure_days + 1) AS purchase_frequency,
        count(DISTINCT product_id) AS unique_products_bought, count(DISTINCT category) AS unique_categories,
        count(DISTINCT store_id) AS stores_visited,
        first(payment_method ORDER BY votes DESC, payment_method) AS preferred_payment
    FROM sales
    GROUP BY customer_id
)
SELECT *, dense_rank() OVER (ORDER BY total_spent DESC) AS revenue_rank,
    dense_rank() OVER (PARTITION BY region ORDER BY total_spent DESC) AS region_revenue_rank,
    CASE WHEN total_spent >= 2000 THEN 'Platinum' WHEN total_spent >= 750 THEN 'Gold'
        WHEN total_spent >= 200 THEN 'Silver' ELSE 'Bronze' END AS clv_tier
FROM customers
