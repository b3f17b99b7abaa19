SELECT window_end AS tile_time, store_id, category, sum(tx_count)::BIGINT AS transaction_count,
    sum(units_sold)::BIGINT AS total_quantity, sum(revenue) AS total_revenue,
    sum(revenue) / sum(tx_count) AS avg_order_value, avg(avg_price) AS avg_unit_price
FROM ({{sales_stream_5m_summary_job}})
GROUP BY ALL
