WITH members AS (
    SELECT unnest(['all', 'store_id', 'product_id', 'category', 'weather', 'date', 'hour']) AS dimension,
        unnest([NULL, store_id, product_id, category, weather, strftime(event_time, '%Y-%m-%d'),
            strftime(event_time, '%H')]) AS member,
        units_sold, revenue, event_time
    FROM sales_transactions
), totals AS (
    SELECT dimension, member, count(*) AS tx_count, sum(units_sold)::BIGINT AS total_units,
        round(sum(revenue), 2) AS total_revenue, avg(revenue) AS avg_revenue, min(revenue) AS min_revenue,
        max(revenue) AS max_revenue, min(event_time) AS first_event_time, max(event_time) AS last_event_time
    FROM members
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY dimension ORDER BY total_revenue DESC)::INT AS revenue_rank
FROM totals
