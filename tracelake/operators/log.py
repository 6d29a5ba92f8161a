"""Event-level operators: positions, successors, prefixes, directly-follows pairs and sorted export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions import days_between, transition_name
from tracelake.operators.ordering import (
    DEFAULT_HOT_CASE_ROWS,
    TIME_ORDER,
    case_window,
    order_columns,
    sequence_events,
)
from tracelake.session import pinned


def event_positions(log: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """Numbers each case's events from 1 by time (nulls last), then recorded order."""
    seq = sequence_events(log, TIME_ORDER, hot_case_rows)
    return seq.select("case_id", "activity", "ts", "seq", "event_position")


def next_events(log: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """Adds the activity and time of each event's successor in its case; null on the last event."""
    seq = sequence_events(log, TIME_ORDER, hot_case_rows)
    return seq.select("case_id", "activity", "ts", "seq", "next_activity", "next_ts")


def prefix_events(log: DataFrame, k: int = 2, columns: list[str] | None = None) -> DataFrame:
    """Keeps the first k events of each case in time order, with their ``event_position``.

    ``row_number() <= k`` is planned as a window group limit that also runs before the
    shuffle, so each task forwards at most k rows per case: a huge case costs no more
    than a small one.
    """
    cols = columns or ["case_id", "activity", "ts", "seq"]
    pos = F.row_number().over(case_window(TIME_ORDER))
    return (
        log.select(*set(cols) | {"case_id", "ts", "seq"})
        .withColumn("event_position", pos)
        .where(F.col("event_position") <= F.lit(k))
        .select(*cols, "event_position")
    )


def directly_follows_pairs(log: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """One row per event that has a successor in its case: the pair and the days between them.

    Rows = events minus cases. ``days`` is null when either time is missing.
    """
    seq = sequence_events(log, TIME_ORDER, hot_case_rows)
    return seq.where(F.col("next_seq").isNotNull() | F.col("next_activity").isNotNull()).select(
        "case_id",
        "seq",
        "activity",
        "next_activity",
        days_between(F.col("ts"), F.col("next_ts")).alias("days"),
        transition_name(F.col("activity"), F.col("next_activity")).alias("transition"),
        (F.unix_micros(F.col("next_ts")) - F.unix_micros(F.col("ts"))).alias("micros"),
    )


def _pair_stats(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Count and exact mean days per key; the microsecond sum is a decimal so it never overflows."""
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("micros").alias("_n_timed"),
        F.sum(F.col("micros").cast("decimal(38,0)")).alias("_micros"),
    ).select(
        *keys,
        "n",
        F.try_divide(F.col("_micros").cast("double"), F.col("_n_timed").cast("double") * F.lit(86_400_000_000.0)).alias(
            "avg_days"
        ),
    )


def transition_times(log: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """Per directly-follows pair of activities: the number of pairs and their mean days."""
    pairs = directly_follows_pairs(log, hot_case_rows)
    return _pair_stats(pairs, ["activity", "next_activity"])


def rank_top(df: DataFrame, k: int | None, order: list, rank_col: str = "rank") -> DataFrame:
    """Keeps the first k rows of a total order and numbers them from 1.

    ``orderBy().limit(k)`` runs as a per-task top-k followed by one merge of at most
    k rows per task, so only the k winners reach the final numbering.
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def bottlenecks(log: DataFrame, k: int = 10, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """The k transitions with the longest mean duration; no minimum support."""
    tt = transition_times(log, hot_case_rows).where(F.col("avg_days").isNotNull())
    order = [F.col("avg_days").desc(), F.col("activity").asc(), F.col("next_activity").asc()]
    top = rank_top(tt, k, order)
    return top.select(
        "rank",
        transition_name(F.col("activity"), F.col("next_activity")).alias("transition"),
        "activity",
        "next_activity",
        "n",
        "avg_days",
    )


def bottlenecks_by_outcome(
    log: DataFrame, labels: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS
) -> DataFrame:
    """Transition counts and mean days per outcome label, over completed cases.

    Pairs are first summed per (case, pair), which collapses a huge case to a handful of
    rows per task before the join with the one-row-per-case label table.
    """
    pairs = directly_follows_pairs(log, hot_case_rows)
    per_case = pairs.groupBy("case_id", "activity", "next_activity").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("micros").alias("_n_timed"),
        F.sum(F.col("micros").cast("decimal(38,0)")).alias("_micros"),
    )
    completed = labels.where(F.col("label").isin(0, 1)).select("case_id", "label")
    joined = per_case.join(completed, "case_id", "inner")
    return joined.groupBy("label", "activity", "next_activity").agg(
        F.sum("_n").alias("n"),
        F.sum("_n_timed").alias("_n_timed"),
        F.sum("_micros").alias("_micros"),
    ).select(
        F.col("label").cast("int"),
        "activity",
        "next_activity",
        F.col("n").cast("bigint"),
        F.try_divide(F.col("_micros").cast("double"), F.col("_n_timed").cast("double") * F.lit(86_400_000_000.0)).alias(
            "avg_days"
        ),
    )


def transition_time_quantiles(
    log: DataFrame, accuracy: int = 10_000, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS
) -> DataFrame:
    """Approximate median and 90th percentile of days per pair, from one mergeable sketch per pair.

    ``percentile_approx`` keeps a bounded summary per group that is merged across tasks,
    so a pair seen billions of times costs the same as a rare one. With ``accuracy`` a,
    the rank error is at most n / a.
    """
    pairs = directly_follows_pairs(log, hot_case_rows).where(F.col("days").isNotNull())
    return pairs.groupBy("activity", "next_activity").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "activity",
        "next_activity",
        "n",
        F.col("_q")[0].alias("p50_days"),
        F.col("_q")[1].alias("p90_days"),
    )


def sort_log(log: DataFrame) -> DataFrame:
    """The log sorted by case id (binary), time (nulls last) and recorded order, with a 1-based ordinal.

    The sort is range-partitioned, so a huge case spreads over several tasks. The ordinal
    is each row's index within its sorted partition plus the row count of all earlier
    partitions, taken from a table with one row per partition.
    """
    ordered = log.select("case_id", "activity", "ts", "seq").orderBy(F.col("case_id").asc(), *order_columns(TIME_ORDER))
    tagged = pinned(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid"))
    offsets = per_part.select(
        "_pid",
        "_first_mid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition of the sorted log.
    out = tagged.join(F.broadcast(offsets), "_pid")
    ordinal = F.col("_mid") - F.col("_first_mid") + F.col("_offset") + F.lit(1)
    return out.select(
        ordinal.cast("bigint").alias("ordinal"), "case_id", "activity", "ts", "seq"
    )
