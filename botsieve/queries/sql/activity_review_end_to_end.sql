WITH posts AS MATERIALIZED (
    SELECT user_id, trim(regexp_replace(lower(body), '[ \t\r\n]+', ' ', 'g'), ' ') AS normalized_text,
           date_trunc('hour', posted_at) AS hour_start,
           regexp_extract_all(lower(body), 'https?://([^ \t\r\n/?#]*@)?([\pL\pN.-]*[\pL\pN])', 2) AS hosts
    FROM {distinct_posts}),
suspects(user_id, check_name) AS (
    SELECT user_id, 'bulk_signups' FROM user_profiles JOIN {bulk_signups} USING (signup_ip) WHERE is_farm
    UNION SELECT user_id, 'coordinated_posts' FROM posts JOIN {coordinated_posts} USING (normalized_text, hour_start)
    UNION SELECT user_id, 'link_campaigns'
          FROM (SELECT user_id, unnest(hosts) AS host FROM posts) JOIN {link_campaigns} USING (host)
    UNION SELECT user_id, 'report_sources' FROM {report_sources} WHERE signal_holds
    UNION SELECT user_id, 'device_rings' FROM {device_rings}
    UNION SELECT user_id, 'failed_login_peaks' FROM {failed_login_peaks}
    UNION SELECT user_id, 'first_month_post_bursts' FROM {first_month_post_bursts}
    UNION SELECT user_id, 'impossible_travel' FROM {impossible_travel})
SELECT user_id, findings, finding_count, risk_score,
       CASE WHEN is_deleted THEN 'deleted'
            WHEN finding IN ('bot', 'human') THEN 'settled'
            WHEN risk_score >= 55 THEN 'queued'
            WHEN finding_count >= 3 THEN 'escalated'
            ELSE 'watch' END AS status
FROM (SELECT user_id, string_agg(check_name, ',' ORDER BY check_name) AS findings, count(*)::INT AS finding_count
      FROM suspects
      GROUP BY user_id)
LEFT JOIN (SELECT user_id, max(risk_score) AS risk_score FROM {incremental_rescore} GROUP BY user_id) USING (user_id)
LEFT JOIN (SELECT user_id, is_deleted FROM {latest_scored_updates}) USING (user_id)
LEFT JOIN {latest_verdicts} USING (user_id)
