SELECT user_id, ff_ratio, low_ff_ratio FROM {score_accounts}
