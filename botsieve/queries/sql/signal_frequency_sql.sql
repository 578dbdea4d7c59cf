SELECT signal, sum(flag)::BIGINT AS triggered, round(avg(1000 * flag)) / 10 AS pct
FROM {standard_rules} LEFT JOIN {flags_by_row} USING (signal)
GROUP BY signal
