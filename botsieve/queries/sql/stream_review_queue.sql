WITH starters AS MATERIALIZED (SELECT user_id, risk_score FROM {account_risk} WHERE risk_tier = 'High')
SELECT user_id, risk_score, update_id, measured_at, user_id IN (SELECT user_id FROM starters) AS in_starting_queue
FROM {latest_scored_updates}
WHERE risk_tier = 'High' AND NOT is_deleted
UNION ALL
SELECT *, NULL, NULL, true FROM starters WHERE user_id NOT IN (SELECT user_id FROM user_updates)
