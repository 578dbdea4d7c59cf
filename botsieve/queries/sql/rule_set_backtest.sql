WITH conditions AS (
    SELECT rule_id, rule_set, weight, len(conditions) AS needed, unnest(conditions, recursive := true)
    FROM signal_rules
    WHERE weight > 0),
valid AS MATERIALIZED (
    FROM conditions
    WHERE measure_name IN {measure_names} AND comparator IN ('<', '<=', '>', '>=') AND NOT isnan(threshold)
    QUALIFY count(*) OVER (PARTITION BY rule_id) = needed),
cells AS (
    FROM (SELECT row_number() OVER () AS row_no, risk_tier, is_bot_label,
                 COLUMNS(* EXCLUDE (user_id, ip_address, risk_tier, is_bot_label))::DOUBLE
          FROM {score_accounts})
    UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS(* EXCLUDE (row_no, risk_tier, is_bot_label))))),
fired AS (
    SELECT row_no, risk_tier, is_bot_label, rule_set, rule_id, weight,
           bool_and((CASE comparator WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold
                                     WHEN '>' THEN value > threshold ELSE value >= threshold END) IS TRUE) AS fires
    FROM cells JOIN valid USING (measure_name)
    GROUP BY ALL),
scores AS (
    SELECT row_no, risk_tier, is_bot_label, rule_set,
           round_even(1000 * sum(if(fires, weight, 0)) / sum(weight), 0) / 10 AS score
    FROM fired
    GROUP BY ALL)
SELECT rule_set, risk_tier AS standard_tier, if(score < 25, 'Low', if(score < 55, 'Medium', 'High')) AS candidate_tier,
       count(*) AS account_count, count(*) FILTER (is_bot_label = 1) AS bot_count,
       count(*) FILTER (is_bot_label = 0) AS human_count
FROM scores
GROUP BY ALL
