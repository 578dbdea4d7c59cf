SELECT report_id, post_id, posts.user_id, posted_at, reported_at,
       epoch_us(reported_at - posted_at) / 1e6 AS seconds_to_report, reason, body
FROM {distinct_reports} filed JOIN {distinct_posts} posts USING (post_id)
WHERE reported_at BETWEEN posted_at AND posted_at + INTERVAL 24 HOUR
  AND filed.received_at <= reported_at + INTERVAL 72 HOUR
  AND posts.received_at <= posted_at + INTERVAL 72 HOUR
