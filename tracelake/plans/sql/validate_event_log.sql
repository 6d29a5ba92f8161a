WITH c AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE case_id IS NULL) AS null_case,
         count(*) FILTER (WHERE activity IS NULL) AS null_activity,
         count(*) FILTER (WHERE event_time IS NULL) AS null_timestamp,
         count(*) FILTER (WHERE amount IS NOT NULL AND NOT regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS bad_amount,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fine_events)) AS repeated_rows,
         count(*) FILTER (WHERE activity IS NOT NULL AND activity <> regexp_replace(activity, '^\s+|\s+$', '', 'g')) AS untrimmed_activity
  FROM fine_events
)
SELECT 'total_rows' AS "check", total_rows AS n_rows FROM c UNION ALL
SELECT 'null_case', null_case FROM c UNION ALL
SELECT 'null_activity', null_activity FROM c UNION ALL
SELECT 'null_timestamp', null_timestamp FROM c UNION ALL
SELECT 'bad_amount', bad_amount FROM c UNION ALL
SELECT 'repeated_rows', repeated_rows FROM c UNION ALL
SELECT 'untrimmed_activity', untrimmed_activity FROM c
