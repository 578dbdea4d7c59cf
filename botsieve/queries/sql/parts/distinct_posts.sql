-- Each post once, with its times in UTC.
SELECT DISTINCT * REPLACE (posted_at AT TIME ZONE 'UTC' AS posted_at, received_at AT TIME ZONE 'UTC' AS received_at)
FROM post_events
