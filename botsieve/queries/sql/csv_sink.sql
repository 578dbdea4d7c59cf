WITH measured AS (FROM raw_users)
FROM {gaps_marked}
