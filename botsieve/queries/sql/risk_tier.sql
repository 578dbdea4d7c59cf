SELECT user_id, risk_score, risk_tier FROM {score_accounts}
