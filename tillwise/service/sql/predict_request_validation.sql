WITH documents AS (
    SELECT request_id AS id, TRY_CAST(payload AS JSON) AS body FROM api_requests WHERE endpoint = '/api/predict'
), rules (place, key, low, high) AS (
    VALUES (1, 'hour', 0, 23), (2, 'day_of_month', 1, 31), (3, 'month', 1, 12), (4, 'is_weekend', 0, 1),
        (5, 'is_rainy', 0, 1), (6, 'holiday', 0, 1), (7, 'temperature', NULL, NULL), (8, 'store_id', NULL, NULL),
        (9, 'product_id', NULL, NULL)
), complaints AS (
    SELECT id, string_agg(key || CASE
        WHEN place <= 6 AND whole IS NULL THEN ' must be an integer'
        WHEN whole NOT BETWEEN low AND high THEN ' must be between ' || low || ' and ' || high
        WHEN place = 7 AND number IS NULL THEN ' must be a number'
        WHEN place > 7 AND (kind NOT IN ('NULL', 'VARCHAR') OR length(text) > 50)
        THEN ' must be a string (max 50 chars)'
    END, '; ' ORDER BY place) AS wrong
    FROM ({{json_fields}}) JOIN rules USING (key)
    GROUP BY id
), judged AS (
    SELECT id, [
            'Missing required field: ' || k FOR k IN ['hour', 'month', 'store_id', 'product_id']
            IF NOT list_contains(json_keys(body), k)
        ] AS missing,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'Request body must be a JSON object'
            WHEN len(missing) > 0 THEN array_to_string(missing, '; ') ELSE wrong END AS errors
    FROM documents LEFT JOIN complaints USING (id)
)
SELECT id AS request_id, errors IS NULL AS is_valid, errors FROM judged
