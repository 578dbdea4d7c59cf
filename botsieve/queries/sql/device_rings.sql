WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT user_id, device_id
    FROM login_events
    WHERE succeeded AND user_id IS NOT NULL AND device_id IS NOT NULL),
bridges AS MATERIALIZED (SELECT DISTINCT a.device_id, b.device_id AS other FROM uses a JOIN uses b USING (user_id)),
reach(user_id, device_id) AS (FROM uses UNION SELECT user_id, other FROM reach JOIN bridges USING (device_id)),
members AS (
    FROM uses
    JOIN (SELECT device_id, min(user_id) AS ring_id FROM reach GROUP BY device_id) USING (device_id)
    LEFT JOIN {account_risk} USING (user_id))
SELECT DISTINCT user_id, ring_id, count(DISTINCT user_id) OVER ring AS ring_size,
       count(DISTINCT device_id) OVER ring AS device_count,
       count(DISTINCT user_id) FILTER (risk_tier = 'High') OVER ring AS high_risk_accounts
FROM members
WINDOW ring AS (PARTITION BY ring_id)
QUALIFY ring_size >= 3
