-- One row per key of each JSON object in documents(id, body), with every way of reading its value.
SELECT id, key, kind, text,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (kind = 'VARCHAR' AND regexp_full_match(text, '-?\d+(\.\d+)?'))
        THEN TRY_CAST(text AS DOUBLE) END AS number,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(text, '-?\d+')
        THEN TRY_CAST(text AS BIGINT) END AS whole,
    {{time_of_text}} AS moment
FROM (
    SELECT id, key, json_type(body, '/' || key) AS kind, json_extract_string(body, '/' || key) AS text
    FROM (SELECT id, body, unnest(json_keys(body)) AS key FROM documents WHERE json_type(body) = 'OBJECT')
)
