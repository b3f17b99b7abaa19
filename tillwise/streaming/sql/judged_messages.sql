-- Every sales message with the first validation rule that it breaks.
WITH checked AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN required_keys IS DISTINCT FROM 5 THEN 'missing_fields'
        WHEN quantity IS NULL OR price IS NULL THEN 'type_error'
        WHEN quantity NOT BETWEEN 1 AND 100 THEN 'quantity_range'
        WHEN price NOT BETWEEN 0.01 AND 10000 THEN 'price_range'
        WHEN (store_id IN (SELECT store_id FROM stores)) IS NOT TRUE THEN 'unknown_store'
        WHEN (product_id IN (SELECT product_id FROM products)) IS NOT TRUE THEN 'unknown_product'
        WHEN event_time IS NULL OR NOT (event_ts LIKE '%Z' OR regexp_full_match(event_ts, '.{19}[+-].*'))
            THEN 'bad_timestamp'
        WHEN abs(epoch_us(event_time) - epoch_us(enqueued_time)) > 86400e6 THEN 'stale'
    END AS fault
    FROM ({{message_fields}})
)
SELECT *, coalesce(fault, if(row_number() OVER copies = 1, 'ok', 'duplicate')) AS reason
FROM checked
WINDOW copies AS (PARTITION BY fault, event_ts, store_id, product_id, quantity, price ORDER BY enqueued_time, event_id)
