WITH weeks AS MATERIALIZED (
    SELECT DISTINCT date_trunc('week', measured_at)::DATE AS week_start FROM {distinct_updates}),
standing AS (
    FROM weeks
    JOIN (FROM {score_accounts} UNION ALL BY NAME FROM {scored_updates})
        ON coalesce(measured_at, '-infinity') < week_start + INTERVAL 7 DAY
    QUALIFY rank() OVER (PARTITION BY week_start, user_id ORDER BY measured_at DESC NULLS LAST, update_id DESC) = 1
        AND is_deleted IS NOT TRUE)
SELECT week_start, count(user_id) AS total_users,
       count(*) FILTER (risk_tier = 'High') AS high_risk_count,
       count(*) FILTER (risk_tier = 'Medium') AS medium_risk_count,
       count(*) FILTER (risk_tier = 'Low') AS low_risk_count,
       avg(risk_score) AS avg_risk_score,
       count(*) FILTER (high_login_freq = 1) AS high_login_freq,
       count(*) FILTER (new_high_activity = 1) AS new_high_activity,
       count(*) FILTER (extreme_posts = 1) AS extreme_posts,
       count(*) FILTER (low_ff_ratio = 1) AS low_ff_ratio,
       count(*) FILTER (location_hopping = 1) AS location_hopping,
       count(*) FILTER (failed_login_flag = 1) AS failed_login_flag,
       count(*) FILTER (community_reported = 1) AS community_reported,
       count(*) FILTER (incomplete_profile = 1) AS incomplete_profile
FROM weeks LEFT JOIN standing USING (week_start)
GROUP BY week_start
