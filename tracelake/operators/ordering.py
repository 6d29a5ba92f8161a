"""Ordered scans within cases that stay balanced when one case is huge.

Most process-mining steps look at a case's events in order: numbering them, pairing each
event with its successor, or running a balance along the trace. The natural plan is a
window partitioned by ``case_id``, which sends every event of a case to one task. Real logs
often hold a catch-all case (an unknown fine number, a default customer) with a large share
of all rows, and that one task then holds all of it.

This module splits such hot cases. A count per case over a small Bernoulli sample (sized so
a case at ``hot_case_rows`` events is expected to show about a hundred sampled rows) finds
the hot ones; at most about ``rows / hot_case_rows`` of them exist, so their ids are a
bounded list. The sample only decides where work is split, never what is computed: every
case, hot or not, gets the same result. Ordinary (cold) cases take the plain single-shuffle window. Hot cases are
range-partitioned on ``(case_id, order...)`` so each partition holds a contiguous run of one
case's events (a *segment*); windows run per ``(case_id, segment)``, and a small table with
one row per hot segment (its size, first row and running offsets) stitches the segments
back together through a broadcast join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.session import pinned

TIME_ORDER = "time"
SOURCE_ORDER = "source"

# Cases with more events than this are split into ordered segments of about this size.
DEFAULT_HOT_CASE_ROWS = 2_000_000

# Upper bound on hot case ids shipped to every task; beyond it the id list is joined, not broadcast.
MAX_BROADCAST_HOT_CASES = 200_000

# Hot case ids up to this many are applied as a literal filter; more are joined.
MAX_LITERAL_HOT_CASES = 1_000

# Expected sampled rows of a case right at the hot threshold.
HOT_SAMPLE_ROWS = 100
HOT_SAMPLE_SEED = 17


def order_columns(order: str = TIME_ORDER) -> list[Column]:
    """Sort order of events within a case: time (nulls last) then recorded order, or recorded order."""
    if order == TIME_ORDER:
        return [F.col("ts").asc_nulls_last(), F.col("seq").asc()]
    if order == SOURCE_ORDER:
        return [F.col("seq").asc()]
    raise ValueError(f"unknown order {order!r}")


def order_key(order: str = TIME_ORDER) -> Column:
    """A struct that compares like :func:`order_columns`, for ``min``/``max`` aggregates."""
    if order == TIME_ORDER:
        return F.struct(F.col("ts").isNull().alias("k0"), F.col("ts").alias("k1"), F.col("seq").alias("k2"))
    return F.struct(F.col("seq").alias("k2"))


def case_window(order: str = TIME_ORDER, extra_partition: tuple[str, ...] = ()):
    return Window.partitionBy("case_id", *extra_partition).orderBy(*order_columns(order))


def hot_cases(log: DataFrame, hot_case_rows: int) -> DataFrame:
    """Cases estimated to hold more than ``hot_case_rows`` events, as ``(case_id, n)``.

    Counts run over a Bernoulli sample of ``HOT_SAMPLE_ROWS / hot_case_rows`` of the rows
    (all rows when that is 1 or more), so the shuffle carries a sliver of the log; ``n`` is
    the sampled count scaled back up. The result has at most about ``rows / hot_case_rows``
    rows.
    """
    fraction = min(1.0, HOT_SAMPLE_ROWS / max(1, hot_case_rows))
    ids = log.select("case_id")
    if fraction < 1.0:
        ids = ids.sample(withReplacement=False, fraction=fraction, seed=HOT_SAMPLE_SEED)
    counts = ids.groupBy("case_id").agg(F.count(F.lit(1)).alias("_k"))
    return counts.where(F.col("_k") > F.lit(hot_case_rows * fraction)).select(
        "case_id", F.ceil(F.col("_k") / F.lit(fraction)).cast("bigint").alias("n")
    )


def _bounded_broadcast(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if n_rows <= limit else df


def split_hot(log: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS):
    """Splits a log into cold rows and hot rows.

    Returns ``(cold, hot_rows, n_hot, n_hot_rows)``; ``hot_rows`` is None when no case is
    hot, and ``n_hot_rows`` is an estimate. Up to ``MAX_LITERAL_HOT_CASES`` hot ids are
    fetched once and applied as a literal filter on both sides, so the two sides always
    agree on which cases are hot; more are pinned and joined.
    """
    hot = hot_cases(log, hot_case_rows)
    few = hot.limit(MAX_LITERAL_HOT_CASES + 1).collect()
    if not few:
        return log, None, 0, 0
    if len(few) <= MAX_LITERAL_HOT_CASES:
        ids = [r["case_id"] for r in few]
        is_hot = F.col("case_id").isin(ids)
        return log.where(~is_hot), log.where(is_hot), len(ids), sum(int(r["n"]) for r in few)
    hot = pinned(hot)
    row = hot.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("rows")).first()
    n_hot, n_hot_rows = int(row["k"]), int(row["rows"])
    ids = _bounded_broadcast(hot.select("case_id"), n_hot, MAX_BROADCAST_HOT_CASES)
    cold = log.join(ids, "case_id", "left_anti")
    hot_rows = log.join(ids, "case_id", "left_semi")
    return cold, hot_rows, n_hot, n_hot_rows


def segment_hot_rows(hot_rows: DataFrame, n_hot_rows: int, rows_per_segment: int, order: str) -> DataFrame:
    """Range-partitions hot rows into contiguous ordered segments and tags each with ``_seg``.

    Segment ids increase with the event order within a case.
    """
    n_parts = max(1, math.ceil(n_hot_rows / max(1, rows_per_segment)))
    ranged = hot_rows.repartitionByRange(n_parts, F.col("case_id").asc(), *order_columns(order))
    return pinned(ranged.withColumn("_seg", F.spark_partition_id()))


def _sequence_local(df: DataFrame, order: str, part: tuple[str, ...]) -> DataFrame:
    w = case_window(order, part)
    nxt = F.lead(F.struct(F.col("activity"), F.col("ts"), F.col("seq"))).over(w)
    return df.withColumn("_rn", F.row_number().over(w)).withColumn("_next", nxt)


def _finish_sequence(df: DataFrame, base_cols: list[str], position: Column, nxt: Column) -> DataFrame:
    return df.select(
        *[F.col(c) for c in base_cols],
        position.cast("int").alias("event_position"),
        nxt.getField("activity").alias("next_activity"),
        nxt.getField("ts").alias("next_ts"),
        nxt.getField("seq").alias("next_seq"),
    )


def sequence_events(
    log: DataFrame,
    order: str = TIME_ORDER,
    hot_case_rows: int = DEFAULT_HOT_CASE_ROWS,
) -> DataFrame:
    """Adds ``event_position`` (from 1) and the successor's ``next_activity``, ``next_ts``, ``next_seq``.

    Order is ``ts`` ascending with nulls last, then ``seq`` (``order="time"``), or ``seq``
    alone (``order="source"``). The successor columns are null on a case's last event.
    Exact copies (same ``seq``) sit next to each other, in either order.
    """
    base_cols = log.columns
    cold, hot_rows, n_hot, n_hot_rows = split_hot(log, hot_case_rows)
    cold_out = _sequence_local(cold, order, ())
    cold_out = _finish_sequence(cold_out, base_cols, F.col("_rn"), F.col("_next"))
    if hot_rows is None:
        return cold_out

    segged = segment_hot_rows(hot_rows, n_hot_rows, hot_case_rows, order)
    local = _sequence_local(segged, order, ("_seg",))
    first_row = F.min(F.struct(order_key(order).alias("k"), F.struct("activity", "ts", "seq").alias("row")))
    segs = local.groupBy("case_id", "_seg").agg(F.count(F.lit(1)).alias("_n"), first_row.alias("_first"))
    wseg = Window.partitionBy("case_id").orderBy("_seg")
    segs = segs.select(
        "case_id",
        "_seg",
        F.coalesce(F.sum("_n").over(wseg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead(F.col("_first").getField("row")).over(wseg).alias("_next_first"),
    )
    # One row per hot segment: bounded by the number of segments plus hot cases.
    joined = local.join(F.broadcast(segs), ["case_id", "_seg"], "inner")
    hot_out = _finish_sequence(
        joined,
        base_cols,
        F.col("_rn") + F.col("_offset"),
        F.coalesce(F.col("_next"), F.col("_next_first")),
    )
    return cold_out.unionByName(hot_out)


def with_segments(
    log: DataFrame, order: str = TIME_ORDER, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS
) -> tuple[DataFrame, bool]:
    """Tags every event with ``_seg``, an ordered segment of its case, and co-locates each segment.

    Cold cases are one segment (0); hot cases are split into contiguous ranges. The result
    is hash-partitioned on ``case_id`` (or ``(case_id, _seg)`` when hot cases exist), so
    windows and aggregates keyed by a superset of those columns need no further shuffle.
    Returns the tagged rows and whether any case was split.
    """
    cold, hot_rows, _n_hot, n_hot_rows = split_hot(log, hot_case_rows)
    if hot_rows is None:
        return log.withColumn("_seg", F.lit(0)).repartition("case_id"), False
    segged = segment_hot_rows(hot_rows, n_hot_rows, hot_case_rows, order)
    both = cold.withColumn("_seg", F.lit(0)).unionByName(segged)
    return both.repartition("case_id", "_seg"), True
