SELECT user_id, account_age_days, posts_per_day, new_high_activity FROM {score_accounts}
