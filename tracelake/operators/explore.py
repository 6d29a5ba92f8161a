"""Overview figures of a log: size, activity frequencies and the amount histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.log import rank_top


def log_overview(log: DataFrame) -> DataFrame:
    """Events, distinct cases and distinct activity texts (exact, so spelling variants count apart)."""
    return log.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("case_id").alias("n_cases"),
        F.count_distinct("activity").alias("n_activities"),
    )


def approx_log_overview(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact event count with HyperLogLog++ estimates of distinct cases and activities.

    Each task keeps a fixed-size sketch (a few kilobytes at ``rsd`` 1 %), so no case id is
    shuffled; the typical relative error is ``rsd``.
    """
    return log.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("case_id", rsd).alias("n_cases_approx"),
        F.approx_count_distinct("activity", rsd).alias("n_activities_approx"),
    )


def activity_frequency(log: DataFrame) -> DataFrame:
    """Events per activity text, ranked largest first, ties by activity (binary order)."""
    counts = log.groupBy("activity").agg(F.count(F.lit(1)).alias("n_events"))
    order = [F.col("n_events").desc(), F.col("activity").asc()]
    return rank_top(counts, None, order).select("activity", "n_events", "rank")


def amounts_below(log: DataFrame, upper: float = 300.0) -> DataFrame:
    """Events with a numeric amount strictly below ``upper``; there is no lower bound."""
    return log.where(F.col("amount") < F.lit(float(upper))).select("case_id", "activity", "seq", "amount")


def amount_histogram(log: DataFrame, upper: float = 300.0, bins: int = 30) -> DataFrame:
    """Event counts in equal-width bins ``[lo, hi)`` of width ``upper / bins``; empty bins are omitted."""
    width = float(upper) / bins
    b = F.floor(F.col("amount") / F.lit(width)).cast("bigint")
    return (
        amounts_below(log, upper)
        .groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select(
            "bin",
            (F.col("bin") * F.lit(width)).alias("lo"),
            (F.col("bin") * F.lit(width) + F.lit(width)).alias("hi"),
            "n_events",
        )
    )


def activity_rework(log: DataFrame) -> DataFrame:
    """Per activity: cases containing it, cases in which it repeats, and the share of repeats.

    Events are first counted per (case, activity), so even a case with billions of events
    leaves one row per activity per task before the second, per-activity aggregation.
    Exact copies of an event count as repeats, as they do in every other count of the log.
    """
    per_case = log.groupBy("case_id", "activity").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_case.groupBy("activity")
        .agg(
            F.count(F.lit(1)).alias("n_cases"),
            F.count_if(F.col("_n") > F.lit(1)).alias("n_rework_cases"),
            F.sum("_n").alias("n_events"),
        )
        .select(
            "activity",
            F.col("n_cases").cast("bigint"),
            F.col("n_rework_cases").cast("bigint"),
            F.col("n_events").cast("bigint"),
            (F.col("n_rework_cases").cast("double") / F.col("n_cases").cast("double")).alias("rework_share"),
        )
    )


def resource_workload(log: DataFrame) -> DataFrame:
    """Events and distinct cases per resource and calendar month (the organisational view).

    Needs a ``resource`` column; events without a resource are left out, events without a
    time fall in a null month. The distinct case count is planned by Spark as a
    (resource, month, case) aggregation first, so a busy resource is collapsed per task
    before any shuffle.
    """
    month = F.date_trunc("month", F.col("ts")).cast("date")
    return (
        log.where(F.col("resource").isNotNull())
        .groupBy(F.col("resource"), month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("case_id").alias("n_cases"),
        )
        .select("resource", "month", F.col("n_events").cast("bigint"), F.col("n_cases").cast("bigint"))
    )
