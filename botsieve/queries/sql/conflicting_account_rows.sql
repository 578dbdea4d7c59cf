SELECT user_id, count(*) AS row_count,
       concat_ws(',',
           if(count(DISTINCT [raw.account_age_days]) > 1, 'account_age_days', NULL),
           if(count(DISTINCT [raw.posts_per_day]) > 1, 'posts_per_day', NULL),
           if(count(DISTINCT [raw.logins_per_day]) > 1, 'logins_per_day', NULL),
           if(count(DISTINCT [raw.ip_address]) > 1, 'ip_address', NULL),
           if(count(DISTINCT [raw.location_changes]) > 1, 'location_changes', NULL),
           if(count(DISTINCT [raw.failed_logins]) > 1, 'failed_logins', NULL),
           if(count(DISTINCT [raw.followers]) > 1, 'followers', NULL),
           if(count(DISTINCT [raw.following]) > 1, 'following', NULL),
           if(count(DISTINCT [raw.reports]) > 1, 'reports', NULL),
           if(count(DISTINCT [raw.profile_completeness]) > 1, 'profile_completeness', NULL),
           if(count(DISTINCT [raw.is_bot_label]) > 1, 'is_bot_label', NULL)) AS differing_columns,
       min(risk_score) AS min_risk_score, max(risk_score) AS max_risk_score,
       count(DISTINCT risk_tier) > 1 AS tier_conflict
FROM {scored_beside_raw}
GROUP BY user_id
HAVING count(*) > 1
