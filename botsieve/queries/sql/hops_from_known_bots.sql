WITH RECURSIVE friends AS MATERIALIZED (FROM {follow_pairs} WHERE is_mutual),
reached(user_id, hops, nearest_bot_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM {latest_verdicts} WHERE finding = 'bot'
    UNION ALL
    SELECT followee_id, min(hops) + 1, min(nearest_bot_id)
    FROM reached JOIN friends ON follower_id = user_id
    WHERE followee_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY followee_id)
FROM (SELECT DISTINCT follower_id AS user_id FROM friends) LEFT JOIN reached USING (user_id)
