WITH days AS (
    SELECT event_time::DATE AS d, round(sum(revenue), 2) AS takings FROM sales_transactions GROUP BY ALL
), measured (check_name, found, low, high) AS (
    SELECT 'row_count', count(*)::DOUBLE, 50001, NULL FROM sales_transactions
    UNION ALL SELECT 'day_count', count(*), 7, 7 FROM days
    UNION ALL SELECT 'avg_order_value', avg(revenue), 10, 60 FROM sales_transactions
    UNION ALL SELECT 'dod_growth_pct', (max_by(takings, d, 2)[1] / max_by(takings, d, 2)[2] - 1) * 100, -30, 30
    FROM days WHERE takings > 100
    UNION ALL SELECT 'orphan_stores', count(*), 0, 0 FROM sales_transactions ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'orphan_products', count(*), 0, 0 FROM sales_transactions ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'region_count', count(DISTINCT region), 3, NULL
    FROM sales_transactions JOIN stores USING (store_id)
    UNION ALL SELECT 'products_rows', count(*), 1, NULL FROM products
    UNION ALL SELECT 'stores_rows', count(*), 1, NULL FROM stores
    UNION ALL SELECT 'forecasts_rows', count(*), 1, NULL FROM sales_forecasts
    UNION ALL SELECT 'alerts_rows', count(*), 1, NULL FROM sales_alerts
)
SELECT check_name, found AS check_value, (found BETWEEN low AND coalesce(high, found)) IS TRUE AS passed FROM measured
