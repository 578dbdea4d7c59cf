WITH measured AS (
    FROM {distinct_updates}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY measured_at DESC, update_id DESC) = 1)
FROM {drop_duplicates} WHERE user_id NOT IN (SELECT user_id FROM user_updates)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, is_deleted) FROM {gaps_marked} WHERE NOT is_deleted
