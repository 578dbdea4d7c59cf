FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM {drop_duplicates})
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
WHERE null_count > 0
