WITH sales AS (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY event_time, event_id) AS place
    FROM ({{sales_stream_job}})
)
SELECT sale.event_id, sale.event_time AS alert_time, sale.store_id, 'spike_or_dip' AS alert_type,
    sale.revenue AS alert_value, count(*)::INT AS history_size
FROM (SELECT *, place - unnest(range(1, 121)) AS earlier_place FROM sales) AS sale
    JOIN sales AS earlier ON earlier.store_id = sale.store_id AND earlier.place = sale.earlier_place
WHERE epoch_us(sale.event_time) - epoch_us(earlier.event_time) <= 1800e6
GROUP BY sale.event_id, sale.event_time, sale.store_id, sale.revenue
HAVING count(*) >= 12 AND count(*) > 40 * least(
    count(*) FILTER (trunc(earlier.revenue) >= trunc(sale.revenue)),
    count(*) FILTER (trunc(earlier.revenue) <= trunc(sale.revenue)))
