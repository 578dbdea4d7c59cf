SELECT user_id, followers, following, ff_ratio FROM {clean_accounts}
