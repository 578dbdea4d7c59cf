-- The rows of the relation "measured", with NaN and empty addresses as null.
SELECT * REPLACE (
    nullif(ip_address, '') AS ip_address,
    if(isnan(posts_per_day), NULL, posts_per_day) AS posts_per_day,
    if(isnan(logins_per_day), NULL, logins_per_day) AS logins_per_day,
    if(isnan(failed_logins), NULL, failed_logins) AS failed_logins,
    if(isnan(profile_completeness), NULL, profile_completeness) AS profile_completeness)
FROM measured
