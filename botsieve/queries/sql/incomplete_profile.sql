SELECT user_id, profile_completeness, incomplete_profile FROM {score_accounts}
