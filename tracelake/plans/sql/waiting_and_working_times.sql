WITH tasks AS (
    SELECT task_id, case_id, activity,
           min(event_time) FILTER (lower(lifecycle) = 'start') AS started,
           max(event_time) FILTER (lower(lifecycle) = 'complete') AS completed
    FROM task_events
    WHERE task_id IS NOT NULL AND case_id IS NOT NULL AND activity IS NOT NULL
    GROUP BY ALL
    HAVING completed >= started
), waits AS (
    SELECT t.activity, t.completed - t.started AS worked,
           (SELECT max(o.completed) FROM tasks o
            WHERE o.case_id = t.case_id AND o.completed <= t.started
              AND (o.task_id, o.activity) <> (t.task_id, t.activity)) AS ready,
           t.started
    FROM tasks t
)
SELECT activity, count(*) AS n_tasks,
       avg(epoch_us(worked)) / 86400e6 AS avg_working_days,
       count(ready) AS n_waits,
       avg(epoch_us(started) - epoch_us(ready)) / 86400e6 AS avg_waiting_days
FROM waits GROUP BY activity
