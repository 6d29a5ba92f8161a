WITH log AS (
  SELECT CAST(user_id AS VARCHAR) || '_' || strftime(ts, '%Y-%m-%d') AS case_id, event_type AS activity,
         CAST(ts AS TIMESTAMP) AS ts, event_id AS seq, value AS amount
  FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
),
seqd AS (SELECT *, lead(activity) OVER w AS next_activity, lead(ts) OVER w AS next_ts, lead(seq) OVER w AS next_seq
         FROM log WINDOW w AS (PARTITION BY case_id ORDER BY ts ASC NULLS LAST, seq)),
pairs AS (SELECT activity, next_activity, epoch_us(next_ts) - epoch_us(ts) AS micros FROM seqd WHERE next_seq IS NOT NULL),
tt AS (SELECT activity, next_activity, count(*) AS n,
              CAST(sum(CAST(micros AS HUGEINT)) AS DOUBLE) / (count(micros) * 86400000000.0) AS avg_days
       FROM pairs GROUP BY activity, next_activity)
SELECT CAST(row_number() OVER (ORDER BY avg_days DESC, activity, next_activity) AS INTEGER) AS rank,
       activity || ' ➡️ ' || next_activity AS transition, activity, next_activity, n, avg_days
FROM tt WHERE avg_days IS NOT NULL ORDER BY avg_days DESC, activity, next_activity LIMIT 10
