-- Each delivered record with its fields, its file's header names, and the reason to reject it, if any.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                   THEN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                         FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
              END AS fields,
           ['account_age_days', 'posts_per_day', 'logins_per_day', 'location_changes',
            'failed_logins', 'followers', 'following', 'reports', 'profile_completeness'] AS measures
    FROM user_csv_lines),
records AS (
    SELECT *, first_value(fields) OVER file AS names, measures || ['user_id', 'ip_address'] AS required
    FROM parsed
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER file > 1 AND line_text <> '')
SELECT *, CASE
    WHEN names IS NULL OR NOT list_has_all(names, required)
         OR len([n FOR n IN names IF n IN required]) > 11 OR len([n FOR n IN names IF n = 'is_bot_label']) > 1
        THEN 'bad_header'
    WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
    WHEN fields[list_position(names, 'user_id')] = '' THEN 'missing_id'
    WHEN false IN [regexp_full_match(fields[list_position(names, m)], '|NaN|-?[0-9]+(\.[0-9]+)?') FOR m IN measures]
        THEN 'bad_number'
    WHEN NOT regexp_full_match(fields[list_position(names, 'is_bot_label')], '|NaN|(-?0+|0*1)(\.0+)?')
        THEN 'bad_label' END AS reason
FROM records
