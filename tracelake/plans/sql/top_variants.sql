WITH log AS (
  SELECT case_id, activity, event_time AS ts, event_id AS seq,
         CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount
  FROM fine_events WHERE case_id IS NOT NULL AND activity IS NOT NULL
), tr AS (SELECT case_id, list(activity ORDER BY seq) AS activities FROM log GROUP BY case_id),
v AS (SELECT activities, count(*) AS n_cases FROM tr GROUP BY activities)
SELECT CAST(row_number() OVER (ORDER BY n_cases DESC, activities) AS INTEGER) AS rank, activities, n_cases
FROM v ORDER BY n_cases DESC, activities LIMIT 10
