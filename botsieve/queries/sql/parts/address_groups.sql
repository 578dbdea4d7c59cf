-- The addresses with several scored rows, null included; the mean score is in unrounded tenths.
SELECT ip_address,
       count(*) AS account_count,
       avg(round(10 * risk_score)) AS mean_tenths,
       count(*) FILTER (risk_tier = 'High') AS high,
       count(*) FILTER (risk_tier = 'Medium') AS medium
FROM {score_accounts}
GROUP BY ip_address
HAVING count(*) > 1
