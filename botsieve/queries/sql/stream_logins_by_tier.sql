SELECT date_trunc('hour', attempted_at) AS hour_start, coalesce(risk_tier, 'Unscored') AS risk_tier,
       count(*) AS attempts, count(*) FILTER (succeeded) AS successes, count(*) FILTER (NOT succeeded) AS failures
FROM {distinct_logins} LEFT JOIN {account_risk} USING (user_id)
GROUP BY 1, 2
