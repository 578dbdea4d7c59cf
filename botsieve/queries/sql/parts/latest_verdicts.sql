-- The latest verdict of each account, in lower case, and its number of verdicts.
SELECT user_id, decided_at, lower(trim(verdict, ' ')) AS finding, count(*) OVER (PARTITION BY user_id) AS review_count
FROM review_verdicts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY decided_at DESC, verdict_id DESC) = 1
