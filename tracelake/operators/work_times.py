"""Waiting and working time per activity, from the starts and completions of tasks.

A slow activity is either slow to do or slow to be taken up, and only the second is cured by more hands. The
waiting time of a task runs from the latest completion of another task of its case to its own start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions import MICROS_PER_DAY
from tracelake.operators.ordering import DEFAULT_HOT_CASE_ROWS, TIME_ORDER, with_segments
from tracelake.session import pinned


def task_spans(task_events: DataFrame) -> DataFrame:
    """One row per task with its first start and last completion, as epoch microseconds.

    A task is a ``task_id`` with its ``case_id`` and ``activity``. Tasks without either time, or completed before they start, are left out.
    """
    known = task_events.where("task_id IS NOT NULL AND case_id IS NOT NULL AND activity IS NOT NULL")
    at, kind = F.unix_micros("event_time"), F.lower("lifecycle")
    spans = known.groupBy("task_id", "case_id", "activity").agg(
        F.min(F.when(kind == "start", at)).alias("started"), F.max(F.when(kind == "complete", at)).alias("completed")
    )
    return spans.where("completed >= started")


def task_waits(task_events: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """``case_id, activity, worked, waited`` per task, in microseconds; ``waited`` is null when nothing was completed before.

    Starts and completions of a case are put in one order of time, in which the latest completion before each start is a
    running maximum. A huge case is cut into spans of time, each of which takes over the latest
    completion of the spans before it.
    """
    moment = lambda at, is_start: F.struct(F.timestamp_micros(at).alias("ts"), F.col(at).alias("at"), F.lit(is_start).alias("is_start"))
    moments = task_spans(task_events).select(
        "case_id", "activity", (F.col("completed") - F.col("started")).alias("worked"), F.lit(0).alias("seq"),
        F.inline(F.array(moment("started", True), moment("completed", False))),
    )
    rows, split = with_segments(moments, TIME_ORDER, hot_case_rows)
    completion = F.when(~F.col("is_start"), F.col("at"))
    earlier = Window.partitionBy("case_id", "_seg").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(completion).over(earlier)
    if split:
        rows = pinned(rows)
        before = Window.partitionBy("case_id").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
        spans = rows.groupBy("case_id", "_seg").agg(F.max(completion).alias("_last"))
        carried = spans.select("case_id", "_seg", F.max("_last").over(before).alias("_carried")).where("_carried IS NOT NULL")
        rows = rows.join(F.broadcast(carried), ["case_id", "_seg"], "left")  # a row for each span of a split case
        latest = F.greatest(latest, F.col("_carried"))
    # All rows of one moment are in one span. A task without duration does not wait for its own completion.
    others_now = F.count(completion).over(Window.partitionBy("case_id", "_seg", "at")) - F.when(F.col("worked") == 0, 1).otherwise(0)
    waited = F.col("at") - F.when(others_now > 0, F.col("at")).otherwise(latest)
    return rows.withColumn("waited", waited).where("is_start").select("case_id", "activity", "worked", "waited")


def waiting_and_working_times(task_events: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """Per activity: tasks and their mean working days, and those that waited (0 days included) with their mean waiting days."""
    days = lambda c: F.try_divide(F.sum(F.col(c).cast("decimal(38,0)")).cast("double"), F.count(c) * F.lit(float(MICROS_PER_DAY)))
    return task_waits(task_events, hot_case_rows).groupBy("activity").agg(
        F.count("*").alias("n_tasks"), days("worked").alias("avg_working_days"), F.count("waited").alias("n_waits"), days("waited").alias("avg_waiting_days")
    )
