-- The clamped rows, with whole ages and counts and the follower ratio.
SELECT *, round_even(followers / nullif(following::DOUBLE + 1, 0) * 10000, 0) / 10000 AS ff_ratio
FROM (SELECT * REPLACE (
          TRY_CAST(trunc(account_age_days) AS BIGINT) AS account_age_days,
          TRY_CAST(trunc(location_changes) AS BIGINT) AS location_changes,
          TRY_CAST(trunc(failed_logins) AS BIGINT) AS failed_logins,
          TRY_CAST(trunc(followers) AS BIGINT) AS followers,
          TRY_CAST(trunc(following) AS BIGINT) AS following,
          TRY_CAST(trunc(reports) AS BIGINT) AS reports)
      FROM {completeness_clamped})
