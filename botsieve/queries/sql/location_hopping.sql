SELECT user_id, location_changes, location_hopping FROM {score_accounts}
