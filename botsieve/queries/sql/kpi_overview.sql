SELECT COLUMNS('_(users|count)$'), round_even(COLUMNS('_(pct|rate|score)$'), 0) / 10
FROM {kpi_rates}
