WITH seen AS (
    SELECT DISTINCT lower(user_email) AS user_email, customer_id, total_spent, total_orders
    FROM access_rights g LEFT JOIN ({{gold_customer_summary}}) c
        ON status = 'Active' AND (user_role = 'Admin' OR user_role <> 'AccessRightAdmin' AND c.region = g.region)
)
SELECT user_email, count(customer_id) AS visible_customers, coalesce(sum(total_spent), 0) AS visible_spent,
    coalesce(sum(total_orders), 0)::BIGINT AS visible_orders,
    list_aggregate(list(customer_id ORDER BY total_spent DESC, customer_id)[:20], 'string_agg', ', ')
        AS top_customer_ids
FROM seen
GROUP BY user_email
