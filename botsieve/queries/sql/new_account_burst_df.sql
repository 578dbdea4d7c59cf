SELECT user_id, account_age_days, posts_per_day, risk_score, risk_tier
FROM {score_accounts}
WHERE account_age_days < 30 AND posts_per_day > 20
ORDER BY posts_per_day DESC, user_id, account_age_days, risk_score, risk_tier
LIMIT 10
