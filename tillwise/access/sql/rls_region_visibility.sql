WITH users AS (
    SELECT lower(user_email) AS user_email,
        list(DISTINCT region ORDER BY region) FILTER (
            status = 'Active' AND user_role NOT IN ('Admin', 'AccessRightAdmin') AND region IS NOT NULL) AS own,
        bool_or(status = 'Active' AND user_role = 'Admin') AS all_sales,
        bool_or(status = 'Active' AND user_role IN ('Admin', 'AccessRightAdmin')) AS all_grants
    FROM access_rights
    GROUP BY 1
), sold AS (
    SELECT region, count(*) AS orders, sum(revenue) AS revenue
    FROM sales_transactions LEFT JOIN stores USING (store_id)
    GROUP BY ALL
)
SELECT user_email, array_to_string(own, ', ') AS regions,
    (SELECT coalesce(sum(orders), 0)::BIGINT FROM sold WHERE all_sales OR region IN own) AS visible_transactions,
    (SELECT coalesce(sum(revenue), 0) FROM sold WHERE all_sales OR region IN own) AS visible_revenue,
    (SELECT count(*) FROM access_rights WHERE all_grants OR region IN own) AS visible_grants
FROM users
