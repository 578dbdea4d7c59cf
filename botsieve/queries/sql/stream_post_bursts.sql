WITH pauses AS (
    SELECT user_id, posted_at,
           posted_at > lag(posted_at) OVER (PARTITION BY user_id ORDER BY posted_at) + INTERVAL 10 MINUTE AS is_start
    FROM {distinct_posts})
SELECT user_id, min(posted_at) AS burst_start, max(posted_at) AS burst_end, count(*) AS post_count,
       count(*) > 100 AS is_extreme
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY posted_at) AS session_no FROM pauses)
GROUP BY user_id, session_no
HAVING count(*) > 20
