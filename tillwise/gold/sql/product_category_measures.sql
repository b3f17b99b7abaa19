SELECT category, count(*) AS product_count, round(sum(total_revenue), 2) AS product_revenue,
    sum(revenue_share) AS revenue_share, avg(viral_rate) AS avg_viral_rate,
    sum(unique_buyers)::BIGINT AS product_buyers
FROM ({{gold_product_summary}})
GROUP BY category
