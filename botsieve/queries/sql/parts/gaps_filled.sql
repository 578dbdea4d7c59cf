-- The rows of the relation "unfilled", filled from the one row of "medians".
SELECT * REPLACE (
    coalesce(account_age_days, (SELECT account_age_days FROM medians)) AS account_age_days,
    coalesce(posts_per_day, (SELECT posts_per_day FROM medians)) AS posts_per_day,
    coalesce(logins_per_day, (SELECT logins_per_day FROM medians)) AS logins_per_day,
    coalesce(location_changes, (SELECT location_changes FROM medians)) AS location_changes,
    coalesce(failed_logins, (SELECT failed_logins FROM medians)) AS failed_logins,
    coalesce(followers, (SELECT followers FROM medians)) AS followers,
    coalesce(following, (SELECT following FROM medians)) AS following,
    coalesce(reports, (SELECT reports FROM medians)) AS reports,
    coalesce(profile_completeness, (SELECT profile_completeness FROM medians)) AS profile_completeness)
FROM unfilled
