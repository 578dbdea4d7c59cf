SELECT user_id, (min(life_day) FILTER (posts > 20))::INT AS first_burst_day, count(*) FILTER (posts > 20) AS burst_days,
       max(posts) AS peak_posts, sum(posts)::BIGINT AS first_month_posts
FROM (SELECT user_id, (epoch_us(posted_at) - epoch_us(created_at)) // 86400000000 AS life_day,
             count(DISTINCT post_id) AS posts
      FROM post_events JOIN user_profiles USING (user_id)
      WHERE posted_at >= created_at AND life_day < 30
      GROUP BY ALL)
GROUP BY user_id
HAVING burst_days > 0
