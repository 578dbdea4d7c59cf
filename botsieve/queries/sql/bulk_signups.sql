WITH peaks AS (
    SELECT signup_ip, count(*) AS signups, max(recent) AS peak_signups,
           first(created_at ORDER BY recent DESC, created_at) AT TIME ZONE 'UTC' AS peak_at,
           count(*) FILTER (risk_tier = 'High') AS high_risk_accounts
    FROM (SELECT *, count(*) OVER last_day AS recent
          FROM user_profiles LEFT JOIN {account_risk} USING (user_id)
          WHERE signup_ip <> '' AND created_at IS NOT NULL
          WINDOW last_day AS (PARTITION BY signup_ip ORDER BY epoch_us(created_at) RANGE 86400000000 - 1 PRECEDING))
    GROUP BY signup_ip
    HAVING peak_signups >= 5),
rates AS (
    SELECT peaks.*,
           count(*) FILTER (created > peak_at - INTERVAL 15 DAY AND created <= peak_at - INTERVAL 1 DAY
                            OR created > peak_at AND created <= peak_at + INTERVAL 14 DAY) / 28 AS usual_signups
    FROM peaks JOIN (SELECT signup_ip, created_at AT TIME ZONE 'UTC' AS created FROM user_profiles) USING (signup_ip)
    GROUP BY ALL)
SELECT *, peak_signups / nullif(usual_signups, 0) AS peak_ratio, peak_signups >= 20 * usual_signups AS is_farm
FROM rates
