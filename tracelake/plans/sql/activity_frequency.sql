WITH log AS (
  SELECT case_id, activity, event_time AS ts, event_id AS seq,
         CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount
  FROM fine_events WHERE case_id IS NOT NULL AND activity IS NOT NULL
)
SELECT activity, count(*) AS n_events,
       CAST(row_number() OVER (ORDER BY count(*) DESC, activity) AS INTEGER) AS rank
FROM log GROUP BY activity
