SELECT * EXCLUDE (raw_score, risk_score, signals_triggered, risk_tier) FROM {score_accounts}
