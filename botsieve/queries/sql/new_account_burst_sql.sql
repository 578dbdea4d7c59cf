SELECT user_id, account_age_days, posts_per_day, logins_per_day, followers, following, risk_score
FROM {score_accounts}
WHERE account_age_days < 30 AND posts_per_day > 20
