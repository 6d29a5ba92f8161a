WITH log AS (
  SELECT CAST(user_id AS VARCHAR) || '_' || strftime(ts, '%Y-%m-%d') AS case_id, event_type AS activity,
         CAST(ts AS TIMESTAMP) AS ts, event_id AS seq, value AS amount
  FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
)
SELECT case_id, CAST(CASE WHEN bool_or(activity = 'purchase') THEN 0 WHEN bool_or(activity = 'error') THEN 1 ELSE -1 END AS INTEGER) AS label,
       count(*) AS n_events
FROM log GROUP BY case_id
