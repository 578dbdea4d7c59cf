WITH moves AS MATERIALIZED (
    SELECT login_id, user_id, attempted_at,
           lag(place_id) OVER (PARTITION BY user_id ORDER BY attempted_at, login_id) AS from_place_id,
           place_id AS to_place_id
    FROM {distinct_logins}
    WHERE succeeded AND user_id IS NOT NULL AND place_id IS NOT NULL AND received_at <= attempted_at + INTERVAL 72 HOUR
    QUALIFY from_place_id <> to_place_id)
SELECT moves.*, count(*) AS location_changes
FROM moves
JOIN moves earlier
    ON earlier.user_id = moves.user_id
    AND earlier.attempted_at > moves.attempted_at - INTERVAL 720 HOUR
    AND (earlier.attempted_at, earlier.login_id) <= (moves.attempted_at, moves.login_id)
GROUP BY ALL
HAVING count(*) > 5
