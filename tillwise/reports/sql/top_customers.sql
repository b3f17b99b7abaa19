WITH spending AS (
    SELECT customer_id, round(sum(revenue), 2) AS total_spent
    FROM sales_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), sorted AS (
    SELECT list(total_spent ORDER BY total_spent) AS amounts, 0.95 * (count(*) + 1) AS place, floor(place)::INT AS below
    FROM spending
), percentile AS (
    SELECT CASE WHEN len(amounts) >= 19
        THEN amounts[below] + (place - below) * coalesce(amounts[below + 1] - amounts[below], 0) END AS threshold
    FROM sorted
)
SELECT customer_id, total_spent, dense_rank() OVER (ORDER BY total_spent DESC) AS revenue_rank,
    rank() OVER (ORDER BY total_spent DESC) <= 5 AS is_top5, (total_spent >= threshold) IS TRUE AS is_top5pct,
    threshold
FROM (SELECT *, (SELECT threshold FROM percentile) AS threshold FROM spending)
QUALIFY is_top5 OR is_top5pct
