SELECT resource, CAST(date_trunc('month', event_time) AS DATE) AS month,
       count(*) AS n_events, count(DISTINCT case_id) AS n_cases
FROM fine_events
WHERE case_id IS NOT NULL AND activity IS NOT NULL AND resource IS NOT NULL
GROUP BY resource, month
