SELECT count(*) FILTER (is_high AND is_bot_label = 1) AS true_positives,
       count(*) FILTER (is_high AND is_bot_label = 0) AS false_positives,
       count(*) FILTER (NOT is_high AND is_bot_label = 1) AS false_negatives,
       count(*) FILTER (NOT is_high AND is_bot_label = 0) AS true_negatives,
       count(*) FILTER ((is_bot_label IN (0, 1)) IS NOT TRUE) AS unlabelled,
       round_even(avg(1000 * is_high::INT) FILTER (is_bot_label = 1), 0) / 10 AS bot_detection_rate,
       round_even(avg(1000 * is_high::INT) FILTER (is_bot_label = 0), 0) / 10 AS false_positive_rate,
       round_even(avg(1000 * is_bot_label) FILTER (is_high AND is_bot_label IN (0, 1)), 0) / 10 AS precision_pct,
       round_even(avg(if(account_age_days < 60, 1000, 0)) FILTER (is_high), 0) / 10 AS new_acct_high_risk_pct
FROM (SELECT *, risk_tier = 'High' AS is_high FROM {score_accounts})
