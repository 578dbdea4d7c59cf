WITH attempts AS MATERIALIZED (
    FROM {distinct_logins} WHERE user_id IS NOT NULL AND attempted_at < TIMESTAMP '2025-04-07'),
moves AS (
    SELECT login_id, true AS is_move
    FROM attempts
    WHERE succeeded AND place_id IS NOT NULL AND attempted_at >= TIMESTAMP '2025-04-07' - INTERVAL 30 DAY
    QUALIFY place_id <> lag(place_id) OVER (PARTITION BY user_id ORDER BY attempted_at, login_id))
SELECT user_id,
       count(*) FILTER (succeeded)
           / greatest(1, count(DISTINCT attempted_at::DATE) FILTER (succeeded)) AS logins_per_day,
       count(*) FILTER (NOT succeeded AND attempted_at >= TIMESTAMP '2025-04-07' - INTERVAL 7 DAY) AS failed_logins,
       count(is_move) AS location_changes,
       last(ip_address ORDER BY attempted_at, login_id) FILTER (succeeded AND ip_address <> '') AS ip_address
FROM attempts LEFT JOIN moves USING (login_id)
GROUP BY user_id
