-- The measures that a rule can test.
FROM unnest(['account_age_days', 'posts_per_day', 'logins_per_day', 'location_changes',
             'failed_logins', 'followers', 'following', 'reports', 'profile_completeness',
             'ff_ratio']) names(measure_name)
