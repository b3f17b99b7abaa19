WITH members AS (
    SELECT *, unnest(['all', 'user_role', 'department', 'resource_name', 'region']) AS dimension,
        unnest([NULL, user_role, department, resource_name, region]) AS member
    FROM access_rights
    UNION ALL BY NAME SELECT 'all' AS dimension
)
SELECT dimension, member, count(access_id) AS all_grants, count(*) FILTER (status = 'Active') AS active_grants,
    count(*) FILTER (status = 'Pending') AS pending_grants, count(*) FILTER (status = 'Revoked') AS revoked_grants,
    active_grants / greatest(all_grants, 1) AS active_rate, revoked_grants / greatest(all_grants, 1) AS revoked_rate,
    count(DISTINCT department) AS department_count, count(DISTINCT resource_name) AS resource_count
FROM members
GROUP BY dimension, member
