-- The figures behind the KPIs, the percentages and scores as unrounded tenths.
SELECT count(*) AS total_users,
       count(*) FILTER (is_high) AS high_risk_count,
       count(*) FILTER (risk_tier = 'Medium') AS medium_risk_count,
       count(*) FILTER (risk_tier = 'Low') AS low_risk_count,
       avg(1000 * is_high::INT) AS high_risk_pct,
       avg(1000 * is_high::INT) FILTER (is_bot_label = 1) AS bot_detection_rate,
       avg(1000 * is_high::INT) FILTER (is_bot_label = 0) AS false_positive_rate,
       avg(if(account_age_days < 60, 1000, 0)) FILTER (is_high) AS new_acct_high_risk_pct,
       avg(round(10 * risk_score)) AS avg_risk_score,
       median(round(10 * risk_score)) AS median_risk_score
FROM (SELECT *, risk_tier = 'High' AS is_high FROM {score_accounts})
