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
),
s AS (SELECT l.activity, lead(l.activity) OVER (PARTITION BY l.case_id ORDER BY l.seq) AS next_activity
      FROM log l JOIN labels b USING (case_id) WHERE b.label <> -1),
c AS (SELECT activity, next_activity, count(*) AS n FROM s GROUP BY activity, next_activity)
SELECT activity, next_activity, n, n / sum(n) OVER (PARTITION BY activity) AS probability FROM c
