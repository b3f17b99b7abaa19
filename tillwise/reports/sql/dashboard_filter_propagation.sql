WITH choices AS (
    SELECT region, category, period, latest, list(DISTINCT sold) AS sold,
        coalesce(region, category, period) IS NULL AS unfiltered
    FROM ({{chosen_transactions}})
    GROUP BY ALL
), product_rows AS ({{gold_product_summary}}), bins AS ({{gold_similarity_bins}})
SELECT c.region, c.category, period, of_products.*, of_bins.*, of_alerts.*, of_grants.*
FROM choices c,
    (
        SELECT count(*) AS product_count, coalesce(sum(total_revenue), 0) AS product_revenue
        FROM product_rows p WHERE unfiltered OR list_contains(sold, p.category)
    ) of_products,
    (
        SELECT coalesce(sum(txn_count), 0)::BIGINT AS similarity_count
        FROM bins b WHERE unfiltered OR list_contains(sold, b.category)
    ) of_bins,
    (
        SELECT count(*) AS alert_count, count(*) FILTER (alert_value > 1000) AS high_value_alerts
        FROM sales_alerts LEFT JOIN stores s USING (store_id) WHERE c.region IS NULL OR s.region = c.region
    ) of_alerts,
    (
        SELECT count(*) AS grant_count, count(*) FILTER (status = 'Active') AS active_grants
        FROM access_rights g
        WHERE (c.region IS NULL OR g.region = c.region) AND (period IS NULL OR period = strftime(granted_date, '%Y-%m')
            OR period = 'last_7_days' AND latest - granted_date BETWEEN 0 AND 6)
    ) of_grants
