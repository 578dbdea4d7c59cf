-- Each login attempt once, with its times in UTC.
SELECT DISTINCT * REPLACE (attempted_at AT TIME ZONE 'UTC' AS attempted_at,
                           received_at AT TIME ZONE 'UTC' AS received_at)
FROM login_events
