SELECT age_bucket,
       count(*) AS total_accounts,
       (sum(1) FILTER (risk_tier = 'High'))::BIGINT AS high_risk,
       round(avg(if(risk_tier = 'High', 1000, 0))) / 10 AS high_risk_pct,
       round(avg(round(10 * risk_score))) / 10 AS avg_risk_score
FROM {rows_by_age}
GROUP BY age_bucket
