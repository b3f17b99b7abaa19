WITH cutoff AS (SELECT max(event_time) - INTERVAL 2160 HOUR FROM monitoring_events)
SELECT count(*) FILTER (event_time < (FROM cutoff)) AS rows_deleted,
    count(*) FILTER ((event_time < (FROM cutoff)) IS NOT TRUE) AS rows_kept, (FROM cutoff) AS cutoff_date
FROM monitoring_events
