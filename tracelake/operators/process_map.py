"""The process as a map: how often one activity follows another, and which links carry the process.

A link from one activity to another counts as a dependency when it is much commoner than its reverse; two
activities that follow each other equally often run in parallel rather than in order. The backbone keeps, for every
activity, the surest link out of it and the surest link into it, so the map stays connected
without a threshold that would suit one log and not the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.ordering import DEFAULT_HOT_CASE_ROWS, SOURCE_ORDER, sequence_events


def link_counts(log: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """How often (``n``) and in how many cases (``n_cases``) each activity directly follows another.

    Cases run in recorded order. A null ``activity`` marks the start of a case and a null ``next_activity`` its end. A
    case is first summed up to its distinct links, so even a huge one adds few rows to the final counts.
    """
    events = sequence_events(log.select("case_id", "activity", "ts", "seq"), SOURCE_ORDER, hot_case_rows)
    link = F.struct("activity", "next_activity")
    start = F.struct(F.lit(None).cast("string").alias("activity"), F.col("activity").alias("next_activity"))
    links = events.select("case_id", F.inline(F.when(F.col("event_position") == 1, F.array(start, link)).otherwise(F.array(link))))
    per_case = links.groupBy("case_id", "activity", "next_activity").agg(F.count("*").alias("n"))
    return per_case.groupBy("activity", "next_activity").agg(F.sum("n").alias("n"), F.count("*").alias("n_cases"))


def process_map(log: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """Adds to every link of :func:`link_counts` its ``dependency`` (-1 to 1) and whether it is in the ``backbone``.

    For two activities a and b the dependency is ``(ab - ba) / (ab + ba + 1)`` with the counts of both directions, for a repeated
    activity ``aa / (aa + 1)``. A link is in the backbone when no other link with the same source, or none with the same target, is
    surer; ties all count. Repeats are never in it, and for starts and ends both values are null.
    """
    links = link_counts(log, hot_case_rows)
    a, b, n = F.col("activity"), F.col("next_activity"), F.col("n")
    inner = a.isNotNull() & b.isNotNull()
    both_ways = F.sum("n").over(Window.partitionBy(F.least(a, b), F.greatest(a, b), inner))
    dependency = F.when(a == b, n / (n + 1)).when(inner, (2 * n - both_ways) / (both_ways + 1))
    links = links.withColumn("dependency", dependency)
    rival = F.when(a != b, F.col("dependency"))
    surest = [F.max(rival).over(Window.partitionBy(end)) for end in ("activity", "next_activity")]
    backbone = F.when(inner, (a != b) & (F.col("dependency") >= F.least(*surest)))
    return links.withColumn("backbone", backbone)
