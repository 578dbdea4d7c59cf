SELECT ip_address, account_count, round(mean_tenths) / 10 AS avg_risk_score,
       high AS high_risk_accounts, medium AS medium_risk_accounts
FROM {address_groups}
ORDER BY account_count DESC, avg_risk_score DESC, ip_address NULLS FIRST
LIMIT 15
