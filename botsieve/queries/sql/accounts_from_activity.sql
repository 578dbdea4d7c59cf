WITH follows AS MATERIALIZED (
    SELECT DISTINCT follower_id, followee_id
    FROM follow_edges
    WHERE follower_id <> followee_id AND (followed_at >= TIMESTAMPTZ '2025-04-07 00:00:00Z') IS NOT TRUE),
unfilled AS MATERIALIZED (
    SELECT user_id,
           (epoch_us(TIMESTAMP '2025-04-07') - epoch_us(created_at)) // 86400000000 AS account_age_days,
           (SELECT count(*) / greatest(1, count(DISTINCT posted_at::DATE))
            FROM {distinct_posts} posts
            WHERE posts.user_id = profiles.user_id AND posted_at < TIMESTAMP '2025-04-07') AS posts_per_day,
           coalesce(logins_per_day, 0) AS logins_per_day,
           ip_address,
           coalesce(location_changes, 0) AS location_changes,
           coalesce(failed_logins, 0) AS failed_logins,
           (SELECT count(*) FROM follows WHERE followee_id = profiles.user_id) AS followers,
           (SELECT count(*) FROM follows WHERE follower_id = profiles.user_id) AS following,
           (SELECT count(*)
            FROM {distinct_reports} filed
            WHERE filed.user_id = profiles.user_id AND reported_at < TIMESTAMP '2025-04-07') AS reports,
           len([field FOR field IN [display_name, bio, avatar_url, website, home_town]
                IF regexp_matches(field, '[^ \t\r\n]')]) / 5 AS profile_completeness
    FROM user_profiles profiles LEFT JOIN {login_measures} USING (user_id)
    WHERE (created_at >= TIMESTAMPTZ '2025-04-07 00:00:00Z') IS NOT TRUE),
medians AS MATERIALIZED {medians_taken}
FROM {rows_scored}
