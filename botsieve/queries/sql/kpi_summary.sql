SELECT metric, coalesce(value, 'N/A') AS value
FROM (SELECT COLUMNS('_(users|count)$')::VARCHAR,
             (round_even(COLUMNS('^high_risk_pct|_score$'), 0) / 10)::VARCHAR,
             (round_even(nullif(COLUMNS('_rate$|^new_acct'), 0), 0) / 10)::VARCHAR
      FROM {kpi_rates})
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
