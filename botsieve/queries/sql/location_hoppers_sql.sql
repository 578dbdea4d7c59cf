SELECT user_id, location_changes, failed_logins, ip_address, risk_score, risk_tier
FROM {score_accounts}
WHERE location_changes > 5
ORDER BY location_changes DESC, user_id, failed_logins, ip_address, risk_score, risk_tier
LIMIT 20
