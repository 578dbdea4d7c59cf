SELECT user_id, login_date, count(*) AS attempts, avg(gap) AS mean_gap_seconds, median(gap) AS median_gap_seconds,
       stddev_pop(gap) / nullif(avg(gap), 0) AS gap_variation
FROM (SELECT user_id, attempted_at::DATE AS login_date,
             epoch_us(attempted_at - lag(attempted_at) OVER (PARTITION BY user_id, login_date ORDER BY attempted_at))
                 / 1e6 AS gap
      FROM {distinct_logins}
      WHERE user_id IS NOT NULL)
GROUP BY user_id, login_date
HAVING count(*) > 10
