SELECT user_id, logins_per_day, risk_score, risk_tier
FROM {score_accounts}
WHERE logins_per_day > 10
ORDER BY logins_per_day DESC, user_id, risk_score, risk_tier
LIMIT 10
