SELECT filed.user_id, count(*) AS report_count, count(*) FILTER (reporter_id IS NULL) AS anonymous_reports,
       count(DISTINCT nullif(reporter_id, filed.user_id)) AS reporter_count,
       count(DISTINCT nullif(reporter_id, filed.user_id)) FILTER (risk_tier = 'High') AS high_risk_reporters,
       reporter_count - high_risk_reporters >= 3 AS signal_holds
FROM {distinct_reports} filed LEFT JOIN {account_risk} risk ON risk.user_id = reporter_id
GROUP BY filed.user_id
HAVING count(*) >= 3
