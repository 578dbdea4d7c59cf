SELECT user_id, window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS failed_logins,
       max(attempted_at) AS last_failed_at
FROM (SELECT *, attempted_at::DATE - to_days(unnest(range(7))::INT) AS window_start
      FROM {distinct_logins}
      WHERE NOT succeeded AND user_id IS NOT NULL AND received_at <= attempted_at + INTERVAL 72 HOUR)
GROUP BY user_id, window_start
HAVING count(*) > 5
