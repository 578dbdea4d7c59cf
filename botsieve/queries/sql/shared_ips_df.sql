SELECT ip_address, account_count, round_even(mean_tenths, 0) / 10 AS avg_risk_score, high AS high_risk_count
FROM {address_groups}
WHERE ip_address IS NOT NULL
ORDER BY account_count DESC, ip_address
LIMIT 10
