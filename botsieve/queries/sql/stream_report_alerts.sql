SELECT user_id, report_id AS alert_report_id, reported_at AS alert_at,
       count(*) OVER (PARTITION BY user_id) AS report_count, risk_score
FROM {distinct_reports} LEFT JOIN {account_risk} USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reported_at, report_id) = 3
