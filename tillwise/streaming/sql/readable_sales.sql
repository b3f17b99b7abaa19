-- The messages that count as sales where the product does not matter.
SELECT * FROM ({{message_fields}})
WHERE store_id IS NOT NULL AND event_time IS NOT NULL AND revenue IS NOT NULL
