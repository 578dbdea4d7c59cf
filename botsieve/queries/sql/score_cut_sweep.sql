WITH scored AS MATERIALIZED (SELECT raw_score, is_bot_label FROM {score_accounts}),
cuts AS (
    SELECT cut::INT AS raw_score_cut, round(1000 * cut / 140) / 10 AS risk_score_cut,
           count(raw_score) AS flagged,
           count(*) FILTER (is_bot_label = 1) AS bots_flagged,
           count(*) FILTER (is_bot_label = 0) AS humans_flagged
    FROM generate_series(0, 140, 5) steps(cut) LEFT JOIN scored ON raw_score >= cut
    GROUP BY cut)
SELECT *,
       bots_flagged / nullif(max(bots_flagged) OVER (), 0) AS detection_rate,
       humans_flagged / nullif(max(humans_flagged) OVER (), 0) AS false_positive_rate,
       bots_flagged / nullif(bots_flagged + humans_flagged, 0) AS bot_precision
FROM cuts
