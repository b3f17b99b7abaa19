SELECT store_id, category, count(*) AS tx_count, sum(revenue) AS total_revenue
FROM sales_transactions
WHERE holiday = 1 AND temperature > 30 AND event_time::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY ALL
