SELECT metric_date, sum(event_count)::BIGINT AS total_events, sum(event_count) / 86400 AS avg_eps,
    max(event_count) / 3600 AS peak_eps, avg(avg_latency_sec) AS avg_latency, min(sla_pct_under_5sec) AS min_sla
FROM ({{ingest_performance_hourly}})
GROUP BY ALL
