SELECT category, floor(similarity_score * 10) / 10 AS similarity_bin, count(*) AS txn_count,
    avg(revenue) AS avg_amount, count(*) FILTER (is_viral) AS viral_count, viral_count / txn_count AS viral_share,
    txn_count / sum(txn_count) OVER (PARTITION BY category) AS bin_share
FROM sales_transactions
WHERE similarity_score BETWEEN 0 AND 1
GROUP BY 1, 2
