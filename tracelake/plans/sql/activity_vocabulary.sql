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
), vocab AS (
  SELECT activity, CAST(row_number() OVER (ORDER BY fc, fnull, fts, fseq) AS INTEGER) AS act_id FROM (
    SELECT activity, arg_min(case_id, (case_id, ts IS NULL, ts, seq)) AS fc,
           arg_min(ts IS NULL, (case_id, ts IS NULL, ts, seq)) AS fnull,
           arg_min(ts, (case_id, ts IS NULL, ts, seq)) AS fts,
           arg_min(seq, (case_id, ts IS NULL, ts, seq)) AS fseq
    FROM log JOIN labels USING (case_id) WHERE label <> -1 AND total_length > 5 GROUP BY activity))
SELECT * FROM vocab
