WITH judged AS (
    SELECT *, CASE
        WHEN regexp_full_match(coalesce(payload, ''), '\s*') THEN 'blank'
        WHEN NOT json_valid(payload) THEN 'invalid_json'
        WHEN strings = 4 AND quoted = 0 AND quantity > 0 AND price > 0 AND holiday IN (0, 1)
            AND temperature IS NOT NULL THEN 'ok'
        ELSE 'invalid_schema'
    END AS status
    FROM ({{message_fields}})
)
SELECT event_id, status, event_ts, store_id, product_id, quantity, price FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT event_id, status FROM judged WHERE status <> 'ok'
