FROM {score_accounts} WHERE user_id NOT IN (SELECT user_id FROM user_updates)
UNION ALL BY NAME
SELECT * EXCLUDE (measured_at, received_at, is_deleted) FROM {latest_scored_updates} WHERE NOT is_deleted
