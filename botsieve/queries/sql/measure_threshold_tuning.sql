WITH cells AS (
    SELECT measure_name, value, count(*) FILTER (is_bot_label = 1) AS bots, count(*) FILTER (is_bot_label = 0) AS humans
    FROM (SELECT COLUMNS(* EXCLUDE (user_id, ip_address))::DOUBLE FROM {clean_accounts} WHERE is_bot_label IN (0, 1))
    UNPIVOT (value FOR measure_name IN (COLUMNS(* EXCLUDE (is_bot_label))))
    GROUP BY ALL),
sums AS (
    SELECT *, sum(bots) OVER series AS all_bots, sum(humans) OVER series AS all_humans,
           sum(bots) OVER (series ORDER BY value) AS bots_to, sum(humans) OVER (series ORDER BY value) AS humans_to,
           sum(bots) OVER (series ORDER BY value DESC) AS bots_from,
           sum(humans) OVER (series ORDER BY value DESC) AS humans_from
    FROM cells
    WINDOW series AS (PARTITION BY measure_name)),
candidates AS (
    SELECT *, sum(bots * (humans_to - humans / 2)) OVER (PARTITION BY measure_name) / (all_bots * all_humans) AS auc,
           if(auc >= 0.5, bots_from, bots_to) AS bots_flagged, if(auc >= 0.5, humans_from, humans_to) AS humans_flagged
    FROM sums
    WHERE all_bots > 0 AND all_humans > 0)
SELECT measure_name, auc, CASE WHEN auc >= 0.5 THEN '>=' WHEN auc < 0.5 THEN '<=' END AS comparator,
       value AS threshold, bots_flagged / all_bots AS detection_rate, humans_flagged / all_humans AS false_positive_rate
FROM {measure_names} LEFT JOIN candidates USING (measure_name)
QUALIFY row_number() OVER (PARTITION BY measure_name
                           ORDER BY bots_flagged * all_humans - humans_flagged * all_bots DESC, value) = 1
