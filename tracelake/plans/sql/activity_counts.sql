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
), seqd AS (
  SELECT *, row_number() OVER w AS event_position,
         lead(activity) OVER w AS next_activity, lead(ts) OVER w AS next_ts,
         lead(seq) OVER w AS next_seq
  FROM log WINDOW w AS (PARTITION BY case_id ORDER BY ts ASC NULLS LAST, seq)
)
SELECT s.case_id, s.activity, count(*) AS n
FROM seqd s JOIN labels b USING (case_id)
WHERE b.label <> -1 AND b.total_length >= 2 AND s.event_position <= 2 GROUP BY s.case_id, s.activity
