-- One row per scored row and signal, with the signal's flag.
FROM (SELECT row_number() OVER () AS row_no, * FROM {score_accounts})
UNPIVOT (flag FOR signal IN (high_login_freq, new_high_activity, extreme_posts, low_ff_ratio,
                             location_hopping, failed_login_flag, community_reported,
                             incomplete_profile))
