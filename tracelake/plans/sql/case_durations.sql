WITH log AS (
  SELECT case_id, activity, event_time AS ts, event_id AS seq
  FROM fine_events WHERE case_id IS NOT NULL AND activity IS NOT NULL
), per_case AS (
  SELECT case_id,
         CASE WHEN bool_or(activity = 'Payment') THEN 0
              WHEN bool_or(activity = 'Send for Credit Collection') THEN 1 ELSE -1 END AS label,
         count(*) AS n_events, min(ts) AS start_ts, max(ts) AS end_ts
  FROM log GROUP BY case_id
)
SELECT case_id, CAST(label AS INTEGER) AS label, n_events, start_ts, end_ts,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 86400000000.0 AS duration_days
FROM per_case
