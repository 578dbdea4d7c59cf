WITH observations AS (
    SELECT user_id, NULL AS measured_at, risk_tier AS state, risk_score FROM {account_risk}
    UNION ALL
    SELECT user_id, measured_at, if(is_deleted, 'Deleted', risk_tier), if(is_deleted, NULL, risk_score)
    FROM {scored_updates}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY user_id, measured_at)),
changes AS (
    FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY measured_at NULLS FIRST))
SELECT user_id, (row_number() OVER account)::INT AS period_no, state, measured_at AS valid_from,
       lead(measured_at) OVER account AS valid_to, risk_score AS opening_risk_score
FROM changes
WINDOW account AS (PARTITION BY user_id ORDER BY measured_at NULLS FIRST)
