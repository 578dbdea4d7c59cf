WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, 0.85::DOUBLE / count(*) OVER (PARTITION BY follower_id) AS share FROM {follow_pairs}),
accounts AS (
    SELECT user_id, user_id IN (SELECT user_id FROM raw_users WHERE is_bot_label = 0
                                EXCEPT SELECT user_id FROM raw_users WHERE is_bot_label = 1) AS is_human
    FROM (SELECT follower_id AS user_id FROM edges UNION SELECT followee_id FROM edges)),
seeds AS MATERIALIZED (
    SELECT *, is_seed::INT / sum(is_seed::INT) OVER () AS seed_share
    FROM (SELECT user_id, is_human OR NOT bool_or(is_human) OVER () AS is_seed FROM accounts)),
held(step, user_id, trust) AS (
    SELECT 0, user_id, seed_share FROM seeds
    UNION ALL
    SELECT step + 1, user_id, coalesce(received, 0) + seed_share * (1 - sum(received) OVER ())
    FROM held
    JOIN seeds USING (user_id)
    LEFT JOIN (SELECT followee_id, sum(trust * share) AS received
               FROM held JOIN edges ON follower_id = user_id
               GROUP BY 1)
        ON followee_id = user_id
    WHERE step < 20)
SELECT user_id, is_seed, trust FROM held JOIN seeds USING (user_id) WHERE step = 20
