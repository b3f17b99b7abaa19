SELECT (1::BIGINT << 61) + 1000 * request_id + event_index AS txn_id,
    event_time, store_id, product_id, category, units_sold, unit_price, revenue, 0::BIGINT AS holiday
FROM ({{api_ingest_job}}) JOIN api_requests USING (request_id)
WHERE status = 'stored' AND event_time BETWEEN received_at - INTERVAL 366 DAY AND received_at + INTERVAL 5 MINUTE
