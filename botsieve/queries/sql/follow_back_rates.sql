WITH pairs AS MATERIALIZED {follow_pairs},
incoming AS (
    SELECT followee_id AS account, count(*) AS followers, count(*) FILTER (risk_tier = 'High') AS high
    FROM pairs LEFT JOIN {account_risk} ON user_id = follower_id
    GROUP BY 1),
outgoing AS (
    SELECT follower_id AS account, count(*) AS follows, count(*) FILTER (is_mutual) AS mutual FROM pairs GROUP BY 1)
SELECT account AS user_id, coalesce(followers, 0) AS follower_count, coalesce(follows, 0) AS following_count,
       coalesce(mutual, 0) AS mutual_count, mutual / follows AS follow_back_rate,
       coalesce(high, 0) AS high_risk_followers, high / followers AS high_risk_follower_share
FROM incoming FULL JOIN outgoing USING (account)
