WITH logins AS MATERIALIZED {distinct_logins},
successes AS MATERIALIZED (
    SELECT *, min(attempted_at) OVER (PARTITION BY user_id) AS in_use_since,
           min(attempted_at) OVER (PARTITION BY user_id, device_id) AS known_since
    FROM logins
    WHERE succeeded AND user_id IS NOT NULL),
takeovers AS (
    SELECT s.login_id, s.user_id, s.attempted_at, s.ip_address, s.device_id,
           count(*) FILTER (NOT other.succeeded) AS failures_before
    FROM successes s JOIN logins other ON other.ip_address = s.ip_address
        AND other.attempted_at >= s.attempted_at - INTERVAL 1 HOUR AND other.attempted_at < s.attempted_at
    WHERE s.device_id IS NOT NULL AND s.ip_address <> ''
        AND s.attempted_at = s.known_since AND s.attempted_at > s.in_use_since
    GROUP BY ALL
    HAVING failures_before > 5 AND failures_before > count(*) FILTER (other.succeeded)),
ended AS MATERIALIZED (
    SELECT *, (SELECT min(s.attempted_at)
               FROM successes s
               WHERE s.user_id = t.user_id AND s.device_id IS NOT NULL
                   AND s.known_since < t.attempted_at AND s.attempted_at > t.attempted_at) AS owner_back_at
    FROM takeovers t)
SELECT *, (SELECT count(*)
           FROM {distinct_posts} p
           WHERE p.user_id = ended.user_id
               AND posted_at >= attempted_at AND posted_at < coalesce(owner_back_at, 'infinity')) AS exposed_posts
FROM ended
