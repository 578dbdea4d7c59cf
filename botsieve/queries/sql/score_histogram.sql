WITH bins AS (
    SELECT *, 100 * (bin_no - 1) / 29 AS bin_start, 100 * bin_no / 29 AS bin_end
    FROM (SELECT risk_tier, unnest(range(1, 30))::INT AS bin_no
          FROM unnest(['Low', 'Medium', 'High']) tiers(risk_tier)))
SELECT bins.*, count(user_id) AS account_count
FROM bins
LEFT JOIN {score_accounts} scored
    ON scored.risk_tier = bins.risk_tier AND risk_score >= bin_start AND risk_score < if(bin_no = 29, 101, bin_end)
GROUP BY ALL
