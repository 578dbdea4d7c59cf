SELECT user_id, raw_score, risk_score FROM {score_accounts}
