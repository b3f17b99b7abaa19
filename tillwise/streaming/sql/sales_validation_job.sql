SELECT event_id, reason = 'ok' AS is_valid, reason FROM ({{judged_messages}})
