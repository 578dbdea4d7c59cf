-- The highest score of each account in the snapshot, and its tier.
SELECT user_id, max(risk_score) AS risk_score, arg_max(risk_tier, risk_score) AS risk_tier
FROM {score_accounts}
GROUP BY user_id
