WITH deliveries(feed_name, event_id, user_id, happened_at, received_at) AS (
    SELECT 'user_updates', update_id, user_id, measured_at, received_at FROM user_updates
    UNION ALL SELECT 'login_events', login_id, user_id, attempted_at, received_at FROM login_events
    UNION ALL SELECT 'post_events', post_id, user_id, posted_at, received_at FROM post_events
    UNION ALL SELECT 'abuse_reports', report_id, user_id, reported_at, received_at FROM abuse_reports),
events AS MATERIALIZED (
    SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS received_date,
           (epoch_us(received_at) - epoch_us(happened_at)) / 1e6 AS delay, count(*) AS copies
    FROM deliveries
    GROUP BY ALL),
judged AS (
    SELECT *, count(*) OVER (same_day ORDER BY delay) AS up_to, count(*) OVER same_day AS total,
           EXISTS (FROM events other
                   WHERE other.feed_name = events.feed_name AND other.user_id = events.user_id
                       AND other.happened_at > events.happened_at
                       AND other.received_at < events.received_at) AS overtaken
    FROM events
    WINDOW same_day AS (PARTITION BY feed_name, received_date))
SELECT feed_name, received_date, sum(copies)::BIGINT AS delivered_rows, count(*) AS event_count,
       count(*) FILTER (delay < 0) AS early_events, count(*) FILTER (delay > 72 * 3600) AS too_late_events,
       count(*) FILTER (overtaken) AS out_of_order_events,
       min(delay) FILTER (2 * up_to >= total) AS p50_delay_seconds,
       min(delay) FILTER (100 * up_to >= 99 * total) AS p99_delay_seconds, max(delay) AS max_delay_seconds
FROM judged
GROUP BY feed_name, received_date
