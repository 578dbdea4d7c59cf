SELECT signal, count(*) FILTER (flag = 1) AS triggered_count, round_even(avg(1000 * flag), 0) / 10 AS triggered_pct
FROM {standard_rules} LEFT JOIN {flags_by_row} USING (signal)
GROUP BY signal
