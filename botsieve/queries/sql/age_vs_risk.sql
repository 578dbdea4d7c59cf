SELECT risk_tier, account_age_days, risk_score, count(*) AS account_count, account_age_days < 60 AS is_new_account
FROM {score_accounts}
WHERE account_age_days IS NOT NULL
GROUP BY ALL
