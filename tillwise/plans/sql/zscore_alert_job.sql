WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS alert_time, store_id,
        round(sum(revenue), 2) AS revenue
    FROM sales_transactions
    GROUP BY ALL
), scored AS (
    SELECT alert_time, store_id, if(revenue > avg(revenue) OVER baseline, 'spike', 'dip') AS alert_type,
        abs(revenue - avg(revenue) OVER baseline) / nullif(stddev_samp(revenue) OVER baseline, 0) AS alert_value
    FROM windows
    WHERE alert_time >= (SELECT max(event_time) FROM sales_transactions) - INTERVAL 24 HOUR
    WINDOW baseline AS (PARTITION BY store_id ORDER BY alert_time ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
    QUALIFY min(revenue) OVER baseline < max(revenue) OVER baseline
)
SELECT * FROM scored ANTI JOIN sales_alerts USING (alert_time, store_id, alert_type)
WHERE round(scored.alert_value, 6) >= 2.5
