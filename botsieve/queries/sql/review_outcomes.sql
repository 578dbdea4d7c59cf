SELECT date_trunc('week', decided_at)::DATE AS week_start, coalesce(state, 'Unscored') AS risk_tier,
       count(*) AS verdict_count, count(*) FILTER (finding = 'bot') AS bot_count,
       count(*) FILTER (finding = 'human') AS human_count,
       bot_count / nullif(bot_count + human_count, 0) AS confirmation_rate
FROM (SELECT user_id, decided_at AT TIME ZONE 'UTC' AS decided_at, lower(trim(verdict, ' ')) AS finding
      FROM review_verdicts) verdicts
LEFT JOIN {tier_history} periods
    ON periods.user_id = verdicts.user_id
    AND decided_at >= coalesce(valid_from, '-infinity') AND decided_at < coalesce(valid_to, 'infinity')
GROUP BY 1, 2
