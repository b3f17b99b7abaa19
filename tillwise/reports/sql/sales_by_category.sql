SELECT category, count(*) AS tx_count, sum(units_sold)::BIGINT AS total_units,
    round(sum(revenue), 2) AS total_revenue, avg(revenue) AS avg_revenue
FROM sales_transactions
GROUP BY ALL
