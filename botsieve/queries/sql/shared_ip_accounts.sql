SELECT ip_address, user_id, risk_score,
       count(*) OVER address AS accounts_on_ip,
       row_number() OVER (address ORDER BY risk_score DESC, user_id) AS rank_on_ip,
       (fsum(risk_score) OVER address - risk_score) / (accounts_on_ip - 1) AS peer_avg_risk_score,
       count(*) FILTER (risk_score >= 55) OVER address - (risk_score >= 55)::INT AS high_risk_peers
FROM (SELECT ip_address, user_id, max(risk_score) AS risk_score
      FROM {score_accounts}
      WHERE ip_address IS NOT NULL
      GROUP BY ALL)
WINDOW address AS (PARTITION BY ip_address)
QUALIFY accounts_on_ip >= 3
