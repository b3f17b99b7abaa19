SELECT lower(user_email) AS user_email,
    if(count(DISTINCT display_name) = 1, min(display_name), 'Unknown') AS display_name,
    if(count(DISTINCT user_role) = 1, min(user_role), 'N/A') AS user_role,
    string_agg(DISTINCT region, ', ' ORDER BY region) AS regions
FROM access_rights
WHERE status = 'Active'
GROUP BY 1
