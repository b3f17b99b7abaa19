SELECT region, count(*) AS rows_processed,
    count(DISTINCT (date_trunc('hour', event_time), store_id, category)) AS aggregate_rows,
    rows_processed / aggregate_rows AS compression_ratio, max(event_time) AS last_event_time,
    date_diff('minute', max(event_time), any_value(latest)) AS freshness_minutes,
    count(DISTINCT store_id) AS active_stores, count(DISTINCT category) AS active_categories,
    round(0.35 * least(100, 20 * active_stores + 4 * active_categories) + 0.65 * CASE
        WHEN freshness_minutes <= 2 THEN 100 WHEN freshness_minutes <= 5 THEN 85
        WHEN freshness_minutes <= 10 THEN 65 WHEN freshness_minutes <= 20 THEN 40 ELSE 15 END)::INT AS health_score,
    CASE WHEN health_score >= 85 THEN 'Healthy' WHEN health_score >= 65 THEN 'Degraded'
        WHEN health_score >= 40 THEN 'Warning' ELSE 'Critical' END AS health_status
FROM (SELECT *, max(event_time) OVER () AS latest FROM sales_transactions) JOIN stores USING (store_id)
GROUP BY region
