SELECT risk_tier, user_count,
       round_even(profile_completeness / 1e5, 0) / 1e3 AS avg_completeness,
       round_even(posts_per_day / 1e5, 0) / 1e3 AS avg_posts_per_day,
       round_even(logins_per_day / 1e5, 0) / 1e3 AS avg_logins_per_day,
       round_even(ff_ratio / 1e5, 0) / 1e3 AS avg_ff_ratio
FROM unnest(['Low', 'Medium', 'High']) tiers(risk_tier)
LEFT JOIN {tier_means} USING (risk_tier)
