WITH loadable AS (
    SELECT event_id FROM ({{judged_messages}})
    WHERE reason IN ('ok', 'duplicate') AND event_time <= enqueued_time + INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY event_ts, store_id, product_id, quantity, price ORDER BY enqueued_time, event_id
    ) = 1
)
SELECT (1::BIGINT << 62) + event_id AS txn_id, * EXCLUDE (event_id)
FROM ({{sales_stream_job}}) SEMI JOIN loadable USING (event_id)
