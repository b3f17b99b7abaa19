WITH observed AS (
    SELECT event_time >= (SELECT max(event_time) FROM sales_transactions) - INTERVAL 168 HOUR AS lately,
        unnest(['unit_price', 'units_sold', 'revenue', 'temperature']) AS feature,
        unnest([unit_price, units_sold, revenue, temperature]) AS x
    FROM sales_transactions
), samples AS (
    SELECT feature, count(x) FILTER (NOT lately) AS n, count(x) FILTER (lately) AS m,
        list(x ORDER BY x) FILTER (NOT lately) AS baseline
    FROM observed
    GROUP BY feature
), placed AS (
    SELECT feature, lately, n, m, len([edge FOR edge IN edges IF edge < x]) AS bin,
        abs(count(*) FILTER (NOT lately) OVER so_far / n - count(*) FILTER (lately) OVER so_far / m) AS gap
    FROM observed JOIN (
        SELECT feature, n, m, [baseline[ceil(k * n / 10)::INT] FOR k IN range(1, 10)] AS edges FROM samples
    ) USING (feature)
    WHERE x IS NOT NULL AND n > 0 AND m > 0
    WINDOW so_far AS (PARTITION BY feature ORDER BY x)
), bins AS (
    SELECT feature, bin, max(gap) AS gap, greatest(count(*) FILTER (NOT lately) / max(n), 0.0001) AS b,
        greatest(count(*) FILTER (lately) / max(m), 0.0001) AS r
    FROM placed
    GROUP BY feature, bin
)
SELECT feature, n AS baseline_rows, m AS recent_rows, max(gap) AS ks_statistic,
    max(gap) > 1.628 * sqrt((n + m) / nullif(n * m, 0)) AS ks_drift, sum((r - b) * ln(r / b)) AS psi,
    psi > 0.2 AS psi_drift
FROM samples LEFT JOIN bins USING (feature)
GROUP BY feature, n, m
