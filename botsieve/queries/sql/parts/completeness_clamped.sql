-- The capped rows, with completeness between 0 and 1.
SELECT * REPLACE (
    if(profile_completeness < 0, 0, if(profile_completeness > 1, 1, profile_completeness)) AS profile_completeness)
FROM {values_capped}
