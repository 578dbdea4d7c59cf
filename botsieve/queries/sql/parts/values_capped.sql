-- The filled rows, capped from above.
SELECT * REPLACE (
    if(posts_per_day > 500, 500, posts_per_day) AS posts_per_day,
    if(logins_per_day > 100, 100, logins_per_day) AS logins_per_day,
    if(location_changes > 60, 60, location_changes) AS location_changes,
    if(failed_logins > 100, 100, failed_logins) AS failed_logins,
    if(followers > 1000000, 1000000, followers) AS followers,
    if(following > 50000, 50000, following) AS following,
    if(reports > 50, 50, reports) AS reports)
FROM {gaps_filled}
