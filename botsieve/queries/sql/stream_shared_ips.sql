SELECT ip_address, attempted_at::DATE AS login_date, count(DISTINCT user_id) AS account_count, count(*) AS login_count
FROM {distinct_logins}
WHERE succeeded AND user_id IS NOT NULL AND ip_address <> ''
GROUP BY 1, 2
HAVING account_count >= 3
