SELECT event_id, event_time AS alert_time, store_id, product_id, 'high_value' AS alert_type, revenue AS alert_value
FROM ({{sales_stream_job}})
WHERE revenue > 1000
