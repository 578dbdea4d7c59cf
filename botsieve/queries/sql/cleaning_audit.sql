WITH kept AS MATERIALIZED {drop_duplicates},
cells AS (
    SELECT *, median(value) OVER (PARTITION BY column_name) AS fill
    FROM (SELECT COLUMNS(* EXCLUDE (user_id, ip_address, is_bot_label))::DOUBLE FROM kept)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
caps(column_name, cap) AS (
    VALUES ('posts_per_day', 500), ('logins_per_day', 100), ('location_changes', 60),
           ('failed_logins', 100), ('followers', 1000000), ('following', 50000), ('reports', 50))
SELECT 'rows_in' AS step, '*' AS column_name, count(*)::DOUBLE AS value FROM raw_users
UNION ALL SELECT 'duplicates_dropped', '*', count(*) - (SELECT count(*) FROM kept) FROM raw_users
UNION ALL SELECT 'rows_out', '*', count(*) FROM kept
UNION ALL SELECT 'values_missing', column_name, count(*) FROM cells WHERE value IS NULL GROUP BY column_name
UNION ALL SELECT 'median_used', column_name, max(fill) FROM cells WHERE value IS NULL GROUP BY column_name
UNION ALL SELECT 'values_capped', column_name, count(*)
          FROM cells JOIN caps USING (column_name)
          WHERE coalesce(value, fill) > cap
          GROUP BY column_name
