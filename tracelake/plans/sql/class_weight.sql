WITH log AS (
  SELECT case_id, activity, event_time AS ts, event_id AS seq,
         CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount
  FROM fine_events WHERE case_id IS NOT NULL AND activity IS NOT NULL
), labels AS (
  SELECT case_id,
         CASE WHEN bool_or(activity = 'Payment') THEN 0
              WHEN bool_or(activity = 'Send for Credit Collection') THEN 1 ELSE -1 END AS label,
         count(*) AS total_length
  FROM log GROUP BY case_id
)
SELECT count(*) FILTER (WHERE label = 0) AS n_neg, count(*) FILTER (WHERE label = 1) AS n_pos,
       CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS pos_weight
FROM labels WHERE label <> -1 AND total_length > 5
