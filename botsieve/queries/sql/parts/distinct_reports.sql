-- Each report once, with its times in UTC.
SELECT DISTINCT * REPLACE (reported_at AT TIME ZONE 'UTC' AS reported_at, received_at AT TIME ZONE 'UTC' AS received_at)
FROM abuse_reports
