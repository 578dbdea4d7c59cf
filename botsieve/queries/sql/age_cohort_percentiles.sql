SELECT user_id, age_bucket,
       if(posts_per_day IS NULL, NULL, count(posts_per_day) OVER (bucket ORDER BY posts_per_day))
           / count(posts_per_day) OVER bucket AS posts_percentile,
       if(logins_per_day IS NULL, NULL, count(logins_per_day) OVER (bucket ORDER BY logins_per_day))
           / count(logins_per_day) OVER bucket AS logins_percentile,
       if(risk_score IS NULL, NULL, count(risk_score) OVER (bucket ORDER BY risk_score))
           / count(risk_score) OVER bucket AS score_percentile
FROM {rows_by_age}
WINDOW bucket AS (PARTITION BY age_bucket)
