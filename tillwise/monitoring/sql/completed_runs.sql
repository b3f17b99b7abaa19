-- Every completed retraining with the readable fields of its run record.
WITH documents AS (
    SELECT *, monitor_id AS id, TRY_CAST(details AS JSON) AS body
    FROM monitoring_events
    WHERE event_type = 'retrain_completed'
), fields AS (
    SELECT id, map(list(key), list(number)) AS numbers, max(text) FILTER (key = 'run_id') AS run_id,
        max(text) FILTER (key = 'decision') AS stated_decision,
        bool_or(key = 'promoted' AND kind = 'BOOLEAN' AND text = 'true') AS promoted,
        max(moment - to_hours(if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), 0, 7)))
            FILTER (key = 'timestamp') AS run_time
    FROM ({{json_fields}})
    GROUP BY id
)
SELECT *, json_type(body) = 'OBJECT' AS has_record, coalesce(numbers['revenue_r2'], numbers['new_r2']) AS revenue_r2
FROM documents LEFT JOIN fields USING (id)
