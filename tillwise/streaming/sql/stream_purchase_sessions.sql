WITH marked AS (
    SELECT *, event_time > INTERVAL 30 MINUTE + lag(event_time) OVER (
        PARTITION BY customer_id ORDER BY event_time) AS after_pause
    FROM sales_transactions
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY event_time) AS pauses FROM marked
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS tx_count,
    sum(units_sold)::BIGINT AS total_units, sum(revenue) AS total_revenue, count(DISTINCT store_id) AS store_count
FROM numbered
GROUP BY customer_id, pauses
