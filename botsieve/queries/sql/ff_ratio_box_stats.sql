WITH ratios AS MATERIALIZED (SELECT risk_tier, ff_ratio FROM {score_accounts} WHERE ff_ratio IS NOT NULL),
boxes AS (
    SELECT risk_tier, count(*) AS account_count, quantile_cont(ff_ratio, 0.25) AS q1,
           quantile_cont(ff_ratio, 0.5) AS q2, quantile_cont(ff_ratio, 0.75) AS q3
    FROM ratios
    GROUP BY risk_tier),
whiskers AS (
    SELECT boxes.*,
           least(q1, min(ff_ratio) FILTER (ff_ratio >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(q3, max(ff_ratio) FILTER (ff_ratio <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM boxes JOIN ratios USING (risk_tier)
    GROUP BY risk_tier, account_count, q1, q2, q3)
SELECT whiskers.*,
       count(*) FILTER (ff_ratio NOT BETWEEN whisker_low AND whisker_high) AS outlier_count,
       count(*) FILTER (ff_ratio < 0.1) AS below_threshold_count
FROM whiskers JOIN ratios USING (risk_tier)
GROUP BY ALL
