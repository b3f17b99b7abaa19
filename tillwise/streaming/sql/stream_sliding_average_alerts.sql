WITH placed AS (
    SELECT store_id, revenue, date_trunc('minute', event_time) - to_minutes(unnest(range(15))) AS window_start
    FROM sales_transactions
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, store_id, avg(revenue) AS avg_revenue,
    count(*) AS tx_count
FROM placed
GROUP BY window_start, store_id
HAVING round(avg(revenue), 6) > 200
