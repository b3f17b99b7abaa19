SELECT lower(user_email) AS user_email, count(*) AS denied_count, max(received_at) AS last_attempt
FROM api_requests
WHERE outcome = 'DENIED'
GROUP BY 1
