-- The scored rows, each with its uncleaned values in the struct "raw".
WITH unfilled AS MATERIALIZED (SELECT *, kept AS raw FROM {drop_duplicates} kept),
     medians AS MATERIALIZED {medians_taken}
FROM {rows_scored}
