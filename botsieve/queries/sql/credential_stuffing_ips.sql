SELECT ip_address, date_trunc('hour', attempted_at) AS hour_start,
       count(*) FILTER (NOT succeeded) AS failures, count(*) FILTER (succeeded) AS successes,
       count(DISTINCT user_id) FILTER (NOT succeeded) AS accounts_failed,
       count(DISTINCT user_id) FILTER (succeeded) AS accounts_entered,
       count(*) FILTER (NOT succeeded AND user_id IS NULL) AS unknown_name_failures
FROM {distinct_logins}
WHERE ip_address <> ''
GROUP BY 1, 2
HAVING accounts_failed > 5 AND failures > successes
