WITH located AS (
    SELECT login_id, user_id, attempted_at,
           [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))] AS direction
    FROM {distinct_logins} JOIN places USING (place_id)
    WHERE succeeded AND user_id IS NOT NULL AND isfinite(latitude) AND isfinite(longitude))
SELECT login_id, user_id, attempted_at, lag(login_id) OVER account AS previous_login_id,
       2 * 6371 * asin(least(1, list_distance(direction, lag(direction) OVER account) / 2)) AS distance_km,
       epoch_us(attempted_at - lag(attempted_at) OVER account) / 1e6 AS elapsed_seconds
FROM located
WINDOW account AS (PARTITION BY user_id ORDER BY attempted_at, login_id)
QUALIFY distance_km > 500 AND (elapsed_seconds = 0 OR distance_km / (elapsed_seconds / 3600) > 1000)
