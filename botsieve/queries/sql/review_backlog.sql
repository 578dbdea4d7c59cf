SELECT row_number() OVER (ORDER BY risk_score DESC, user_id) AS queue_position, user_id, risk_score,
       coalesce(review_count, 0) AS review_count, decided_at AT TIME ZONE 'UTC' AS last_reviewed_at
FROM {account_risk} LEFT JOIN {latest_verdicts} USING (user_id)
WHERE risk_score >= 55 AND coalesce(finding, '') NOT IN ('bot', 'human')
