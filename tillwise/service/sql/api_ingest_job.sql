WITH posted AS (
    SELECT request_id, received_at, TRY_CAST(payload AS JSON) AS sent,
        if(json_type(sent) = 'OBJECT', [sent], json_extract(sent, '$[*]')) AS events
    FROM api_requests
    WHERE endpoint = '/api/ingest'
), documents AS (
    SELECT *, request_id || '/' || event_index AS id
    FROM (
        SELECT request_id, received_at, unnest(range(len(events)))::INT AS event_index, unnest(events) AS body
        FROM posted
        WHERE len(events) <= 1000
    )
), fields AS (
    SELECT id, list(key) AS keys, max(text) FILTER (key = 'store_id') AS store_id,
        max(text) FILTER (key = 'product_id') AS product_id, max(text) FILTER (key = 'category') AS given_category,
        max(whole) FILTER (key = 'quantity') AS units_sold, max(number) FILTER (key = 'revenue') AS revenue,
        max(moment) FILTER (key = 'event_time') AS given_time
    FROM ({{json_fields}})
    GROUP BY id
), judged AS (
    SELECT *, if('event_time' IN keys, given_time, received_at) AS event_time, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN list_has_all(keys, ['store_id', 'product_id', 'quantity', 'revenue']) IS NOT TRUE THEN 'missing_fields'
        WHEN units_sold IS NULL OR revenue IS NULL THEN 'bad_number'
        WHEN units_sold NOT BETWEEN 0 AND 100000 OR revenue NOT BETWEEN 0 AND 10000000 THEN 'out_of_range'
        WHEN store_id IS NULL OR product_id IS NULL OR event_time IS NULL THEN 'not_stored'
        ELSE 'stored'
    END AS status
    FROM documents LEFT JOIN fields USING (id)
)
SELECT request_id, event_index, status, event_time, store_id, product_id,
    if('category' IN keys, given_category, 'Unknown') AS category, units_sold,
    coalesce(round((revenue / nullif(units_sold, 0))::DECIMAL(24, 8), 2)::DOUBLE, revenue) AS unit_price, revenue
FROM judged
WHERE status = 'stored'
UNION ALL BY NAME
SELECT request_id, event_index, status FROM judged WHERE status <> 'stored'
UNION ALL BY NAME
SELECT request_id, -1 AS event_index, 'bad_request' AS status
FROM posted
WHERE (len(events) BETWEEN 1 AND 1000) IS NOT TRUE
