WITH windows AS ({{weather_stock_correlation_job}})
SELECT correlation_signal, count(*) AS signal_count, coalesce(avg(avg_temperature), 0) AS avg_temperature,
    coalesce(avg(avg_stock_price), 0) AS avg_stock_price, avg(total_revenue) AS avg_revenue,
    sum(total_revenue) AS total_revenue, min(window_end) AS first_window, max(window_end) AS last_window
FROM windows
WHERE window_end >= (SELECT max(window_end) FROM windows) - INTERVAL 24 HOUR
GROUP BY correlation_signal
