-- The standard signals in order, with their weights and descriptions.
SELECT *
FROM (VALUES (1, 'high_login_freq', 20, 'logins/day > 10'),
             (2, 'new_high_activity', 20, 'account <60d AND posts >20/day'),
             (3, 'extreme_posts', 25, 'posts/day > 100'),
             (4, 'low_ff_ratio', 15, 'followers/following < 0.1'),
             (5, 'location_hopping', 15, 'location_changes > 5 in 30d'),
             (6, 'failed_login_flag', 15, 'failed_logins > 5 in 7d'),
             (7, 'community_reported', 20, 'reports >= 3'),
             (8, 'incomplete_profile', 10, 'profile_completeness < 0.40')) rules(rule_no, signal, weight, description)
