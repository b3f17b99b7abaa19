SELECT *, rejected_messages / sum(rejected_messages) OVER (PARTITION BY arrival_hour) AS share_of_hour
FROM (
    SELECT date_trunc('hour', enqueued_time) AS arrival_hour, reason, count(*) AS rejected_messages,
        min(event_id) AS first_event_id
    FROM ({{judged_messages}})
    WHERE reason <> 'ok'
    GROUP BY ALL
)
