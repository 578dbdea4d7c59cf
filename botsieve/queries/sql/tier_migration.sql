WITH present AS (
    SELECT user_id, max(risk_score) AS risk_score, arg_max(risk_tier, risk_score) AS risk_tier
    FROM {incremental_rescore}
    GROUP BY user_id)
SELECT coalesce(former.risk_tier, 'New') AS from_tier, coalesce(present.risk_tier, 'Deleted') AS to_tier,
       count(*) AS account_count, count(*) FILTER (user_id IN (SELECT user_id FROM user_updates)) AS updated_count,
       avg(round(10 * present.risk_score) - round(10 * former.risk_score)) / 10 AS avg_score_change
FROM (SELECT user_id FROM raw_users UNION SELECT user_id FROM user_updates)
LEFT JOIN {account_risk} former USING (user_id)
LEFT JOIN present USING (user_id)
GROUP BY ALL
