SELECT signal,
       count(*) FILTER (flag = 1 AND is_bot_label = 1) AS bots_flagged,
       count(*) FILTER (flag = 1 AND is_bot_label = 0) AS humans_flagged,
       avg(is_bot_label) FILTER (flag = 1 AND is_bot_label IN (0, 1)) AS bot_precision,
       avg(flag) FILTER (is_bot_label = 1) AS detection_rate,
       count(*) FILTER (is_lost) AS high_lost,
       count(*) FILTER (is_lost AND is_bot_label = 1) AS high_bots_lost,
       count(*) FILTER (is_lost AND is_bot_label = 0) AS high_humans_lost
FROM (SELECT *, risk_tier = 'High' AND 100 * (raw_score - flag * weight) / 140 < 55 AS is_lost
      FROM {standard_rules} LEFT JOIN {flags_by_row} USING (signal))
GROUP BY signal
