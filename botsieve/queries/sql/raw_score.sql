SELECT user_id, high_login_freq, new_high_activity, extreme_posts, low_ff_ratio, location_hopping,
       failed_login_flag, community_reported, incomplete_profile, raw_score
FROM {score_accounts}
