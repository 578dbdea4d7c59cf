WITH attempts AS MATERIALIZED (FROM {distinct_logins} WHERE user_id IS NOT NULL),
loads AS (
    SELECT user_id, attempted_at,
           count(*) OVER (PARTITION BY user_id ORDER BY attempted_at
                          RANGE INTERVAL 168 HOUR - INTERVAL 1 MICROSECOND PRECEDING) AS failures
    FROM attempts
    WHERE NOT succeeded),
peaks AS (
    SELECT user_id, max(failures) AS peak_failures, first(attempted_at ORDER BY failures DESC, attempted_at) AS peak_at,
           min(attempted_at) AS first_crossed_at
    FROM loads
    WHERE failures > 5
    GROUP BY user_id)
SELECT *, (SELECT min(attempted_at)
           FROM attempts
           WHERE succeeded AND attempts.user_id = peaks.user_id AND attempted_at > first_crossed_at) AS next_success_at
FROM peaks
