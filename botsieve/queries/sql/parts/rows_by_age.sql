-- The scored rows with their age bucket.
SELECT *, coalesce((SELECT arg_min(label, below)
                    FROM (VALUES ('0-7 days', 7), ('8-30 days', 30), ('31-90 days', 90), ('91-365 days', 365))
                         buckets(label, below)
                    WHERE account_age_days < below), '1+ year') AS age_bucket
FROM {score_accounts}
