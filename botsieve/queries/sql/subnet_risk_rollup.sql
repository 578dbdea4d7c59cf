WITH addresses AS (
    SELECT *, trim(ip_address, ' ') AS address, string_split(address, '.') AS o,
           len(o) = 4 AND len([part FOR part IN o IF TRY_CAST(part AS UTINYINT)::VARCHAR = part]) = 4 AS is_valid
    FROM {score_accounts}),
networks AS (
    SELECT *, unnest(if(is_valid, [o[1] || '.0.0.0/8', o[1] || '.' || o[2] || '.0.0/16',
                                   o[1] || '.' || o[2] || '.' || o[3] || '.0/24'], ['other'])) AS network
    FROM addresses)
SELECT network, string_split(network, '/')[2]::INT AS prefix_length, count(*) AS account_count,
       count(DISTINCT address) AS address_count, count(*) FILTER (risk_tier = 'High') AS high_risk_count,
       avg(risk_score) AS avg_risk_score
FROM networks
GROUP BY network
