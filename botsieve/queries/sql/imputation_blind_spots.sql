SELECT user_id, risk_score, risk_tier,
       round(1000 * (
           if(high_login_freq = 1 OR raw.logins_per_day IS NULL, 20, 0)
           + if((account_age_days < 60 OR raw.account_age_days IS NULL)
                AND (posts_per_day > 20 OR raw.posts_per_day IS NULL), 20, 0)
           + if(extreme_posts = 1 OR raw.posts_per_day IS NULL, 25, 0)
           + if(low_ff_ratio = 1 OR raw.followers IS NULL OR raw.following IS NULL, 15, 0)
           + if(location_hopping = 1 OR raw.location_changes IS NULL, 15, 0)
           + if(failed_login_flag = 1 OR raw.failed_logins IS NULL, 15, 0)
           + if(community_reported = 1 OR raw.reports IS NULL, 20, 0)
           + if(incomplete_profile = 1 OR raw.profile_completeness IS NULL, 10, 0)) / 140) / 10 AS possible_risk_score,
       concat_ws(',',
           if(raw.account_age_days IS NULL, 'account_age_days', NULL),
           if(raw.posts_per_day IS NULL, 'posts_per_day', NULL),
           if(raw.logins_per_day IS NULL, 'logins_per_day', NULL),
           if(raw.location_changes IS NULL, 'location_changes', NULL),
           if(raw.failed_logins IS NULL, 'failed_logins', NULL),
           if(raw.followers IS NULL, 'followers', NULL),
           if(raw.following IS NULL, 'following', NULL),
           if(raw.reports IS NULL, 'reports', NULL),
           if(raw.profile_completeness IS NULL, 'profile_completeness', NULL)) AS missing_measures
FROM {scored_beside_raw}
WHERE risk_tier <> 'High' AND possible_risk_score >= 55
