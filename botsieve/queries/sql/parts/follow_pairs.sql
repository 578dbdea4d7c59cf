-- Each follow of another account once, and whether it is returned.
SELECT DISTINCT follower_id, followee_id,
       (followee_id, follower_id) IN (SELECT (follower_id, followee_id) FROM follow_edges) AS is_mutual
FROM follow_edges
WHERE follower_id <> followee_id
