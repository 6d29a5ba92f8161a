WITH per_case AS (
  SELECT activity, case_id, count(*) AS n
  FROM fine_events WHERE case_id IS NOT NULL AND activity IS NOT NULL
  GROUP BY activity, case_id
)
SELECT activity, count(*) AS n_cases, count(*) FILTER (WHERE n > 1) AS n_rework_cases,
       sum(n) AS n_events, (count(*) FILTER (WHERE n > 1)) / count(*)::DOUBLE AS rework_share
FROM per_case GROUP BY activity
