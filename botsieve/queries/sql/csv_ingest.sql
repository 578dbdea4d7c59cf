SELECT file_name, line_no,
       nullif(fields[list_position(names, 'user_id')], '') AS user_id,
       TRY_CAST(nullif(fields[list_position(names, 'account_age_days')], 'NaN') AS DOUBLE) AS account_age_days,
       TRY_CAST(nullif(fields[list_position(names, 'posts_per_day')], 'NaN') AS DOUBLE) AS posts_per_day,
       TRY_CAST(nullif(fields[list_position(names, 'logins_per_day')], 'NaN') AS DOUBLE) AS logins_per_day,
       nullif(fields[list_position(names, 'ip_address')], '') AS ip_address,
       TRY_CAST(nullif(fields[list_position(names, 'location_changes')], 'NaN') AS DOUBLE) AS location_changes,
       TRY_CAST(nullif(fields[list_position(names, 'failed_logins')], 'NaN') AS DOUBLE) AS failed_logins,
       TRY_CAST(nullif(fields[list_position(names, 'followers')], 'NaN') AS DOUBLE) AS followers,
       TRY_CAST(nullif(fields[list_position(names, 'following')], 'NaN') AS DOUBLE) AS following,
       TRY_CAST(nullif(fields[list_position(names, 'reports')], 'NaN') AS DOUBLE) AS reports,
       TRY_CAST(nullif(fields[list_position(names, 'profile_completeness')], 'NaN') AS DOUBLE) AS profile_completeness,
       TRY_CAST(nullif(fields[list_position(names, 'is_bot_label')], 'NaN') AS INT) AS is_bot_label
FROM {delivered_records}
WHERE reason IS NULL
