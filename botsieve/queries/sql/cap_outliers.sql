WITH unfilled AS MATERIALIZED {drop_duplicates}, medians AS MATERIALIZED {medians_taken}
FROM {values_capped}
