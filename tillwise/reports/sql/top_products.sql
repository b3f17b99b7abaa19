WITH sold AS (
    SELECT product_id, round(sum(revenue), 2) AS total_revenue, count(*) AS tx_count,
        sum(units_sold)::BIGINT AS total_units
    FROM sales_transactions
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id)::INT AS list_position, product_id,
    coalesce(product_name, product_id) AS product_name, total_revenue, tx_count, total_units
FROM sold LEFT JOIN products USING (product_id)
QUALIFY list_position <= 10
