SELECT monitor_id, run_id, run_time,
    coalesce(nullif(stated_decision, ''), if(promoted, 'PROMOTE', 'HOLD')) AS decision, revenue_r2,
    numbers['quantity_r2'] AS quantity_r2, numbers['duration_sec'] AS duration_sec,
    row_number() OVER newest_first AS recency_rank, lead(revenue_r2) OVER newest_first AS previous_revenue_r2
FROM ({{completed_runs}})
WHERE has_record
WINDOW newest_first AS (ORDER BY run_time DESC NULLS LAST, monitor_id DESC)
