-- Each update once, scored with the snapshot's medians.
WITH measured AS {distinct_updates},
     medians AS MATERIALIZED {snapshot_medians},
     unfilled AS {gaps_marked}
FROM {rows_scored}
