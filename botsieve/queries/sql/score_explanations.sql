WITH reasons AS (
    SELECT *, raw_score - sum(weight) OVER (PARTITION BY row_no ORDER BY weight DESC, rule_no) AS remaining
    FROM {flags_by_row} JOIN {standard_rules} USING (signal)
    WHERE flag = 1 AND risk_tier <> 'Low')
SELECT user_id, risk_score, risk_tier,
       string_agg(signal, ',' ORDER BY weight DESC, rule_no) AS reasons,
       first(signal ORDER BY weight DESC, rule_no) AS top_reason,
       (1 + count(*) FILTER (100 * remaining / 140 >= if(risk_tier = 'High', 55, 25)))::INT AS signals_to_lower_tier
FROM reasons
GROUP BY row_no, user_id, risk_score, risk_tier
