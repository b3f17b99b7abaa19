-- Every sales message with its fields, each null unless readable.
WITH documents AS (
    SELECT *, event_id AS id, TRY_CAST(payload AS JSON) AS body FROM sales_events
), fields AS (
    SELECT id,
        count(*) FILTER (key IN ('timestamp', 'store_id', 'product_id', 'quantity', 'price')) AS required_keys,
        count(*) FILTER (key IN ('timestamp', 'store_id', 'product_id', 'weather') AND kind = 'VARCHAR') AS strings,
        count(*) FILTER (key IN ('quantity', 'price', 'temperature', 'holiday') AND kind = 'VARCHAR') AS quoted,
        max(text) FILTER (key = 'timestamp') AS event_ts, max(moment) FILTER (key = 'timestamp') AS event_time,
        max(text) FILTER (key = 'store_id') AS store_id, max(text) FILTER (key = 'product_id') AS product_id,
        max(whole) FILTER (key = 'quantity') AS quantity, max(number) FILTER (key = 'price') AS price,
        max(number) FILTER (key = 'temperature') AS temperature, max(text) FILTER (key = 'weather') AS weather,
        max(whole) FILTER (key = 'holiday') AS holiday
    FROM ({{json_fields}})
    GROUP BY id
)
SELECT *, quantity * price AS revenue, greatest(event_time, enqueued_time - INTERVAL 60 SECOND) AS floor_time
FROM documents LEFT JOIN fields USING (id)
