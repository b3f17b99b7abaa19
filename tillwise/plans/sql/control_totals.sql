SELECT store_id, category, weather, count(*) AS tx_count, sum(units_sold)::BIGINT AS total_units,
    sum(revenue) AS total_revenue, count(temperature) AS temperature_count, max(event_time) AS last_event_time
FROM sales_transactions
GROUP BY ALL
