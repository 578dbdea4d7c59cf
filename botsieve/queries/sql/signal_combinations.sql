WITH RECURSIVE flags AS MATERIALIZED (
    SELECT row_no, is_bot_label, signal, rule_no, flag FROM {flags_by_row} JOIN {standard_rules} USING (signal)),
shares AS MATERIALIZED (SELECT signal, rule_no, avg(flag) AS share, count(*) AS total FROM flags GROUP BY ALL),
subsets AS (
    SELECT [signal] AS members, rule_no, share * total AS expected FROM shares
    UNION ALL
    SELECT members || [signal], shares.rule_no, expected * share
    FROM subsets JOIN shares ON shares.rule_no > subsets.rule_no),
patterns AS (
    SELECT fired, is_bot_label, count(*) AS size
    FROM (SELECT is_bot_label, list(signal ORDER BY rule_no) AS fired
          FROM flags
          WHERE flag = 1
          GROUP BY row_no, is_bot_label)
    GROUP BY ALL)
SELECT array_to_string(members, ',') AS signals, len(members)::INT AS signal_count, sum(size)::BIGINT AS support,
       sum(if(fired = members, size, 0))::BIGINT AS exact_count, sum(size) / expected AS lift,
       sum(if(is_bot_label = 1, size, 0)) / sum(size) FILTER (is_bot_label IN (0, 1)) AS bot_share
FROM subsets JOIN patterns ON list_has_all(fired, members)
GROUP BY members, expected
