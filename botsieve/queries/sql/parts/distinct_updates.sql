-- Each update once, with its times in UTC.
SELECT DISTINCT * REPLACE (measured_at AT TIME ZONE 'UTC' AS measured_at, received_at AT TIME ZONE 'UTC' AS received_at)
FROM user_updates
