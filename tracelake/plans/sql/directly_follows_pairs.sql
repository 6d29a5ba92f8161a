WITH log AS (
  SELECT case_id, activity, event_time AS ts, event_id AS seq,
         CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount
  FROM fine_events WHERE case_id IS NOT NULL AND activity IS NOT NULL
), seqd AS (
  SELECT *, row_number() OVER w AS event_position,
         lead(activity) OVER w AS next_activity, lead(ts) OVER w AS next_ts,
         lead(seq) OVER w AS next_seq
  FROM log WINDOW w AS (PARTITION BY case_id ORDER BY ts ASC NULLS LAST, seq)
), pairs AS (
  SELECT case_id, seq, activity, next_activity,
         epoch_us(next_ts) - epoch_us(ts) AS micros
  FROM seqd WHERE next_seq IS NOT NULL
)
SELECT case_id, seq, activity, next_activity, micros / 86400000000.0 AS days,
       activity || ' ➡️ ' || next_activity AS transition
FROM pairs
