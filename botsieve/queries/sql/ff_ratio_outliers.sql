SELECT risk_tier, ff_ratio, count(*) AS account_count
FROM {score_accounts} JOIN {ff_ratio_box_stats} USING (risk_tier)
WHERE ff_ratio NOT BETWEEN whisker_low AND whisker_high
GROUP BY risk_tier, ff_ratio
