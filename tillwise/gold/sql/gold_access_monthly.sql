WITH months AS (
    SELECT date_trunc('month', granted_date)::DATE AS month_date, user_role, department, status,
        count(DISTINCT lower(user_email)) AS user_count, count(*) AS new_grants,
        count(*) FILTER (status = 'Revoked') AS revoked_count
    FROM access_rights
    WHERE granted_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.user_count - coalesce(earlier.user_count, 0) AS monthly_growth,
    monthly_growth / earlier.user_count AS monthly_growth_rate
FROM months AS m LEFT JOIN months AS earlier
    ON earlier.month_date = m.month_date - INTERVAL 1 MONTH AND earlier.user_role = m.user_role
    AND earlier.department IS NOT DISTINCT FROM m.department AND earlier.status IS NOT DISTINCT FROM m.status
