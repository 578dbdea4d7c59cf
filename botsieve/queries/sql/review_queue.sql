FROM {score_accounts} WHERE risk_tier = 'High'
