WITH e AS (
    SELECT activity, case_id,
           lead(activity) OVER w AS next_activity,
           row_number() OVER w AS position
    FROM fine_events
    WHERE case_id IS NOT NULL AND activity IS NOT NULL
    WINDOW w AS (PARTITION BY case_id ORDER BY event_id)
), links AS (
    SELECT case_id, activity, next_activity FROM e
    UNION ALL
    SELECT case_id, NULL, activity FROM e WHERE position = 1
), counted AS (
    SELECT activity, next_activity, count(*) AS n, count(DISTINCT case_id) AS n_cases FROM links GROUP BY ALL
), rated AS (
    SELECT c.*,
           CASE WHEN c.activity = c.next_activity THEN c.n / (c.n + 1)
                WHEN c.activity IS NOT NULL AND c.next_activity IS NOT NULL
                THEN (c.n - coalesce(r.n, 0)) / (c.n + coalesce(r.n, 0) + 1) END AS dependency
    FROM counted c LEFT JOIN counted r ON r.activity = c.next_activity AND r.next_activity = c.activity
)
SELECT activity, next_activity, n, n_cases, dependency,
       CASE WHEN activity = next_activity THEN false
            WHEN dependency IS NOT NULL THEN
                NOT EXISTS (FROM rated o WHERE o.activity <> o.next_activity AND o.activity = r.activity AND o.dependency > r.dependency)
                OR NOT EXISTS (FROM rated o WHERE o.activity <> o.next_activity AND o.next_activity = r.next_activity AND o.dependency > r.dependency)
       END AS backbone
FROM rated r
