WITH sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY follower_id) AS size FROM {follow_pairs} QUALIFY size >= 10)
SELECT a.follower_id AS user_a, b.follower_id AS user_b, count(*) AS shared_followees,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.followee_id = b.followee_id AND a.follower_id < b.follower_id
GROUP BY user_a, user_b, a.size, b.size
HAVING similarity >= 0.5
