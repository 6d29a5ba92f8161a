"""Waiting and working times of tasks made up for the test, and of a huge case that is cut into spans."""

import datetime as dt

from tracelake.operators import work_times as W
from tracelake.sources.tables import read_named

DAY = dt.datetime(2024, 1, 1)


def events(spark, tasks):
    """Start and completion rows of ``(task_id, case_id, activity, start day, completion day)``; a None day has no row."""
    rows = [(t, c, a, kind, DAY + dt.timedelta(days=d)) for t, c, a, *days in tasks for kind, d in zip(("START", "complete"), days) if d is not None]
    return spark.createDataFrame(rows, "task_id long, case_id string, activity string, lifecycle string, event_time timestamp")


def test_waits_for_the_latest_completion_of_another_task(spark):
    tasks = [(1, "a", "open", 0, 2), (2, "a", "send", 1, 5), (3, "a", "pay", 5, 6), (4, "a", "check", 5, 5), (5, "a", "close", 9, 9), (6, "b", "open", 3, 4)]
    broken = [(7, "a", "lost", None, 8), (8, "a", "lost", 8, None), (9, "a", "lost", 8, 7), (10, None, "lost", 8, 8)]
    table = events(spark, tasks + broken)
    day = 86_400_000_000
    got = {(r.case_id, r.activity): (r.worked / day, r.waited if r.waited is None else r.waited / day) for r in W.task_waits(table.union(table)).collect()}
    assert got == {
        ("a", "open"): (2, None), ("a", "send"): (4, None), ("a", "pay"): (1, 0), ("a", "check"): (0, 0), ("a", "close"): (0, 3), ("b", "open"): (1, None),
    }
    alone = {r.activity: r.waited for r in W.task_waits(events(spark, [(1, "a", "x", 1, 2), (2, "a", "y", 4, 4)])).collect()}
    assert alone == {"x": None, "y": 2 * day}


def test_a_huge_case_gives_the_same_times_in_spans(spark, sf001):
    table = read_named(spark, sf001, "task_events")
    assert sorted(W.waiting_and_working_times(table, hot_case_rows=60).collect()) == sorted(W.waiting_and_working_times(table).collect())
