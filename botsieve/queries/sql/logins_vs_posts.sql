SELECT risk_tier, logins_per_day, posts_per_day, count(*) AS account_count,
       logins_per_day > 10 AS above_login_threshold, posts_per_day > 100 AS above_post_threshold
FROM {score_accounts}
WHERE logins_per_day IS NOT NULL AND posts_per_day IS NOT NULL
GROUP BY ALL
