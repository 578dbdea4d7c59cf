WITH days AS (
    SELECT (created_at AT TIME ZONE 'UTC')::DATE AS signup_date, count(*) AS signups,
           count(is_high) AS scored_accounts, count(*) FILTER (is_high) AS high_risk_accounts,
           avg(is_high::INT) AS high_risk_share
    FROM user_profiles
    LEFT JOIN (SELECT user_id, bool_or(risk_tier = 'High') AS is_high FROM {incremental_rescore} GROUP BY user_id)
        USING (user_id)
    WHERE created_at IS NOT NULL
    GROUP BY 1)
SELECT *, coalesce(sum(signups) OVER before, 0) / 28 AS prior_daily_mean,
       signups / nullif(prior_daily_mean, 0) AS surge_ratio
FROM days
WINDOW before AS (ORDER BY signup_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
