WITH hourly AS (
    SELECT event_time::DATE AS sale_date, hour(event_time)::INT AS sale_hour, round(sum(revenue), 2) AS revenue,
        count(*) AS tx_count
    FROM sales_transactions
    WHERE event_time::DATE = (SELECT max(event_time)::DATE FROM sales_transactions)
    GROUP BY ALL
)
SELECT *, (revenue - avg(revenue) OVER ()) / nullif(stddev_samp(revenue) OVER (), 0) AS z_score,
    CASE WHEN z_score > 2 THEN 'SURGE DETECTED' ELSE 'Normal' END AS status
FROM hourly
