FROM (VALUES ('clean', 'clean_accounts', (SELECT count(*) FROM {clean_accounts})),
             ('score', 'score_accounts', (SELECT count(*) FROM {score_accounts})),
             ('score', 'review_queue', (SELECT count(*) FROM {review_queue})),
             ('analysis', 'kpi_summary', (SELECT count(*) FROM {kpi_summary})),
             ('analysis', 'abnormal_logins_df', (SELECT count(*) FROM {abnormal_logins_df})),
             ('analysis', 'shared_ips_df', (SELECT count(*) FROM {shared_ips_df})),
             ('analysis', 'new_account_burst_df', (SELECT count(*) FROM {new_account_burst_df})),
             ('analysis', 'location_hoppers_df', (SELECT count(*) FROM {location_hoppers_df})),
             ('analysis', 'tier_profile_df', (SELECT count(*) FROM {tier_profile_df})),
             ('analysis', 'signal_frequency_df', (SELECT count(*) FROM {signal_frequency_df})))
     outputs(stage, output_name, row_count)
UNION ALL SELECT 'sql', report, row_count FROM {sql_catalog}
UNION ALL SELECT 'charts', chart, row_count FROM {chart_tables}
