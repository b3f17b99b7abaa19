WITH listed AS (
    SELECT DISTINCT lower(user_email) AS user_email, trim(unnest(string_split(allowed_store_ids, ',')), ' ') AS store_id
    FROM access_rights
    WHERE status = 'Active'
), sold AS (
    SELECT store_id, count(*) AS orders, sum(revenue) AS revenue FROM sales_transactions GROUP BY ALL
)
SELECT user_email, count(store_id) AS allowed_stores, coalesce(sum(orders), 0)::BIGINT AS visible_transactions,
    coalesce(sum(revenue), 0) AS visible_revenue
FROM (SELECT DISTINCT lower(user_email) AS user_email FROM access_rights)
    LEFT JOIN (SELECT * FROM listed WHERE store_id <> '') USING (user_email)
    LEFT JOIN sold USING (store_id)
GROUP BY user_email
