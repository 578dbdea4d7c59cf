SELECT user_id, failed_logins, failed_login_flag FROM {score_accounts}
