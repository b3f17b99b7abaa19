SELECT count(*) AS total_rows, count(ingest_lag_seconds) AS lag_rows, min(ingest_lag_seconds) AS min_lag,
    max(ingest_lag_seconds) AS max_lag, avg(ingest_lag_seconds) AS avg_lag,
    quantile_cont(ingest_lag_seconds::DOUBLE, 0.5) AS p50, quantile_cont(ingest_lag_seconds::DOUBLE, 0.95) AS p95
FROM sales_transactions
