SELECT trim(regexp_replace(lower(body), '[ \t\r\n]+', ' ', 'g'), ' ') AS normalized_text,
       date_trunc('hour', posted_at) AS hour_start, count(DISTINCT user_id) AS account_count, count(*) AS post_count,
       count(DISTINCT user_id) FILTER (risk_tier = 'High') AS high_risk_accounts
FROM {distinct_posts} LEFT JOIN {account_risk} USING (user_id)
WHERE normalized_text <> ''
GROUP BY 1, 2
HAVING account_count >= 3
