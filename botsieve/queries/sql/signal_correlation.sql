WITH flags AS MATERIALIZED (SELECT row_no, signal, flag FROM {flags_by_row}),
found AS (
    SELECT a.signal AS signal_a, b.signal AS signal_b, nullif(corr(a.flag, b.flag), 'NaN'::DOUBLE) AS correlation
    FROM flags a JOIN flags b USING (row_no)
    GROUP BY ALL)
FROM (SELECT signal AS signal_a, unnest(list(signal) OVER ()) AS signal_b FROM {standard_rules})
LEFT JOIN found USING (signal_a, signal_b)
