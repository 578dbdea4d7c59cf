SELECT rule_no, signal, weight, count(*) FILTER (flag = 1) AS triggered, description
FROM {standard_rules} LEFT JOIN {flags_by_row} USING (signal)
GROUP BY ALL
