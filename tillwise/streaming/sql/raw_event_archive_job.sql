SELECT partition_id, year(enqueued_time)::INT AS archive_year, month(enqueued_time)::INT AS archive_month,
    day(enqueued_time)::INT AS archive_day, hour(enqueued_time)::INT AS archive_hour, count(*) AS message_count,
    count(*) - count(payload) AS null_payloads, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM sales_events
GROUP BY ALL
