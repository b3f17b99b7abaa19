WITH months AS (
    SELECT month_date, status, sum(user_count)::BIGINT AS user_count, sum(new_grants)::BIGINT AS new_grants,
        sum(revoked_count)::BIGINT AS revoked_count
    FROM ({{gold_access_monthly}})
    GROUP BY ALL
)
SELECT m.*, m.user_count - coalesce(earlier.user_count, 0) AS monthly_growth,
    monthly_growth / earlier.user_count AS monthly_growth_rate,
    CASE WHEN monthly_growth_rate > 0 THEN '▲ ' WHEN monthly_growth_rate < 0 THEN '▼ ' ELSE '► ' END
        || format('{:.1f}%', round(coalesce(monthly_growth_rate, 0) * 100, 1)) AS growth_text,
    CASE m.status WHEN 'Active' THEN '#22C55E' WHEN 'Pending' THEN '#F59E0B' WHEN 'Revoked' THEN '#EF4444'
        ELSE '#94A3B8' END AS status_colour
FROM months AS m LEFT JOIN months AS earlier
    ON earlier.month_date = m.month_date - INTERVAL 1 MONTH AND earlier.status IS NOT DISTINCT FROM m.status
