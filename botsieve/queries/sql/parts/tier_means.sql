-- Per tier, the mean of each measure in hundred-millionths, so that the sums are whole numbers.
SELECT risk_tier, count(*) AS user_count,
       avg(round(1e8 * COLUMNS('profile_completeness|_per_day|^ff_ratio|risk_score')))
FROM {score_accounts}
GROUP BY risk_tier
