SELECT * EXCLUDE (ff_ratio) FROM {clean_accounts}
