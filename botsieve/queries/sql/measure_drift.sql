WITH cells AS MATERIALIZED (
    FROM (SELECT is_current, COLUMNS(* EXCLUDE (is_current, user_id, ip_address, risk_tier))::DOUBLE
          FROM (SELECT false AS is_current, * FROM {score_accounts}
                UNION ALL BY NAME SELECT true AS is_current, * FROM {incremental_rescore}))
    UNPIVOT (value FOR measure_name IN (COLUMNS(* EXCLUDE (is_current))))),
sides AS (
    SELECT measure_name, count(*) FILTER (NOT is_current) AS snapshot_count,
           count(*) FILTER (is_current) AS current_count,
           median(value) FILTER (NOT is_current) AS snapshot_median, median(value) FILTER (is_current) AS current_median
    FROM (FROM {measure_names} UNION ALL SELECT 'risk_score') LEFT JOIN cells USING (measure_name)
    GROUP BY measure_name),
steps AS (
    SELECT measure_name, sum(count(*) FILTER (NOT is_current)) OVER upward AS snapshot_reached,
           sum(count(*) FILTER (is_current)) OVER upward AS current_reached
    FROM cells
    GROUP BY measure_name, value
    WINDOW upward AS (PARTITION BY measure_name ORDER BY value))
SELECT sides.*,
       max(abs(snapshot_reached / nullif(snapshot_count, 0) - current_reached / nullif(current_count, 0)))
           AS ks_distance
FROM sides LEFT JOIN steps USING (measure_name)
GROUP BY ALL
