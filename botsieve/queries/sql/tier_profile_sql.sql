SELECT risk_tier, user_count,
       round(profile_completeness / 1e5) / 1e3 AS avg_profile_completeness,
       round(posts_per_day / 1e6) / 1e2 AS avg_posts_per_day,
       round(logins_per_day / 1e6) / 1e2 AS avg_logins_per_day,
       round(ff_ratio / 1e4) / 1e4 AS avg_ff_ratio,
       round(risk_score / 1e7) / 1e1 AS avg_risk_score
FROM {tier_means}
