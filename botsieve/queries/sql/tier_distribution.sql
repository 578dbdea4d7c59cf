SELECT risk_tier, count(user_id) AS account_count,
       round_even(1000 * account_count / nullif(sum(account_count) OVER (), 0), 0) / 10 AS pct
FROM unnest(['Low', 'Medium', 'High']) tiers(risk_tier)
LEFT JOIN {score_accounts} USING (risk_tier)
GROUP BY risk_tier
