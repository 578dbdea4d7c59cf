SELECT report_no, report, true AS succeeded, row_count, NULL::VARCHAR AS error_message
FROM (VALUES (1, 'abnormal_logins_sql', (SELECT count(*) FROM {abnormal_logins_sql})),
             (2, 'shared_ips_sql', (SELECT count(*) FROM {shared_ips_sql})),
             (3, 'new_account_burst_sql', (SELECT count(*) FROM {new_account_burst_sql})),
             (4, 'location_hoppers_sql', (SELECT count(*) FROM {location_hoppers_sql})),
             (5, 'tier_profile_sql', (SELECT count(*) FROM {tier_profile_sql})),
             (6, 'signal_frequency_sql', (SELECT count(*) FROM {signal_frequency_sql})),
             (7, 'priority_review_sql', (SELECT count(*) FROM {priority_review_sql})),
             (8, 'age_buckets_sql', (SELECT count(*) FROM {age_buckets_sql})))
     reports(report_no, report, row_count)
