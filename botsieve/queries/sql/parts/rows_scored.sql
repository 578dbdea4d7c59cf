-- The cleaned rows with their flags, scores and tier.
SELECT *,
       ((logins_per_day > 10) IS TRUE)::INT AS high_login_freq,
       ((account_age_days < 60 AND posts_per_day > 20) IS TRUE)::INT AS new_high_activity,
       ((posts_per_day > 100) IS TRUE)::INT AS extreme_posts,
       ((ff_ratio < 0.1) IS TRUE)::INT AS low_ff_ratio,
       ((location_changes > 5) IS TRUE)::INT AS location_hopping,
       ((failed_logins > 5) IS TRUE)::INT AS failed_login_flag,
       ((reports >= 3) IS TRUE)::INT AS community_reported,
       ((profile_completeness < 0.4) IS TRUE)::INT AS incomplete_profile,
       20 * high_login_freq + 20 * new_high_activity + 25 * extreme_posts + 15 * low_ff_ratio
           + 15 * location_hopping + 15 * failed_login_flag + 20 * community_reported
           + 10 * incomplete_profile AS raw_score,
       round(1000 * raw_score / 140) / 10 AS risk_score,
       high_login_freq + new_high_activity + extreme_posts + low_ff_ratio + location_hopping
           + failed_login_flag + community_reported + incomplete_profile AS signals_triggered,
       if(risk_score < 25, 'Low', if(risk_score < 55, 'Medium', 'High')) AS risk_tier
FROM {rows_cleaned}
