SELECT user_id, posts_per_day, extreme_posts FROM {score_accounts}
