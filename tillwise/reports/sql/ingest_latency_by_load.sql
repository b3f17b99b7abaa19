WITH arrivals AS (
    SELECT ingest_lag_seconds AS lag,
        1::BIGINT << floor(log2(count(*) OVER (PARTITION BY date_trunc('minute', enqueued_time))))::INT AS load
    FROM sales_transactions
    WHERE enqueued_time IS NOT NULL AND ingest_lag_seconds IS NOT NULL
), ranked AS (
    SELECT *, 100 * row_number() OVER (PARTITION BY load ORDER BY lag) // count(*) OVER (PARTITION BY load) AS covered
    FROM arrivals
)
SELECT load AS sales_per_minute, count(*) AS sale_count, avg(lag) AS avg_lag,
    min(lag) FILTER (covered >= 50) AS p50, min(lag) FILTER (covered >= 95) AS p95,
    min(lag) FILTER (covered >= 99) AS p99, 100 * count(*) FILTER (lag <= 5) / count(*) AS sla_pct_under_5sec
FROM ranked
GROUP BY load
