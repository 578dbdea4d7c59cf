-- The median of each measure in the relation "unfilled".
SELECT median(account_age_days::DOUBLE) AS account_age_days,
       median(posts_per_day::DOUBLE) AS posts_per_day,
       median(logins_per_day::DOUBLE) AS logins_per_day,
       median(location_changes::DOUBLE) AS location_changes,
       median(failed_logins::DOUBLE) AS failed_logins,
       median(followers::DOUBLE) AS followers,
       median(following::DOUBLE) AS following,
       median(reports::DOUBLE) AS reports,
       median(profile_completeness::DOUBLE) AS profile_completeness
FROM unfilled
