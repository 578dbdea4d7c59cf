SELECT user_id, logins_per_day, high_login_freq FROM {score_accounts}
