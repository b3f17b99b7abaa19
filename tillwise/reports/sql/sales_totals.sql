SELECT count(*) AS tx_count, coalesce(sum(units_sold), 0)::BIGINT AS total_units,
    round(coalesce(sum(revenue), 0), 2) AS total_revenue, avg(revenue) AS avg_revenue,
    min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM sales_transactions
