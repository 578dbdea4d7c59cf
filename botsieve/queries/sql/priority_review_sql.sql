SELECT user_id, signals_triggered, risk_score, account_age_days, posts_per_day, logins_per_day,
       location_changes, failed_logins, profile_completeness, ff_ratio
FROM {score_accounts}
WHERE risk_tier = 'High' AND signals_triggered >= 3
ORDER BY risk_score DESC, user_id, signals_triggered, account_age_days, posts_per_day,
         logins_per_day, location_changes, failed_logins, profile_completeness, ff_ratio
LIMIT 25
