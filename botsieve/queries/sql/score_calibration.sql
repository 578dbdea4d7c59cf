-- The isotonic fit at a score is the greatest, over starts up to it, of the least mean of a run through it.
WITH rates AS MATERIALIZED (
    SELECT raw_score, risk_score, count(*) AS labelled_count, count(*) FILTER (is_bot_label = 1) AS bot_count,
           avg(is_bot_label) AS observed_rate
    FROM {score_accounts}
    WHERE is_bot_label IN (0, 1)
    GROUP BY ALL),
runs AS (
    SELECT a.raw_score AS low, b.raw_score AS high, sum(b.bot_count) OVER run / sum(b.labelled_count) OVER run AS rate
    FROM rates a JOIN rates b ON b.raw_score >= a.raw_score
    WINDOW run AS (PARTITION BY a.raw_score ORDER BY b.raw_score))
SELECT *, (SELECT min(rate) FROM runs WHERE raw_score BETWEEN low AND high GROUP BY low ORDER BY 1 DESC LIMIT 1)
              AS bot_probability
FROM rates
