SELECT user_id, reports, community_reported FROM {score_accounts}
