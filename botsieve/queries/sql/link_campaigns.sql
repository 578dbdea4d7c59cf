WITH links AS (
    SELECT *, unnest(regexp_extract_all(lower(body), 'https?://([^ \t\r\n/?#]*@)?([\pL\pN.-]*[\pL\pN])', 2)) AS host
    FROM {distinct_posts})
SELECT host, count(DISTINCT user_id) AS account_count, count(DISTINCT post_id) AS post_count,
       count(DISTINCT user_id) FILTER (risk_tier = 'High') AS high_risk_accounts,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM links LEFT JOIN {account_risk} USING (user_id)
GROUP BY host
HAVING account_count >= 3
