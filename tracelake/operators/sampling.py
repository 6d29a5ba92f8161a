"""Reproducible samples and exact-size splits.

Every row gets a seeded hash of its key (``functions.seeded_hash``), which does not depend on
partitioning. Choosing the q rows with the smallest hashes gives a uniformly random subset of
exactly q rows. Rather than ranking all rows (a window that would put each stratum into one
task), rows are bucketed by the leading bits of their hash; bucket counts (a small table)
show which single bucket holds the q-th row, and only that bucket is ranked.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions import seeded_hash
from tracelake.session import materialize

HASH_BITS = 32
# Leading hash bits used for buckets: 65,536 buckets per stratum.
BUCKET_BITS = 16
# Largest set of chosen keys broadcast to filter another table.
MAX_BROADCAST_KEYS = 5_000_000


def _with_hash(df: DataFrame, key: str, seed: int, purpose: str) -> DataFrame:
    h = seeded_hash(seed, purpose, F.col(key))
    return df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), HASH_BITS - BUCKET_BITS))


def choose_smallest(
    df: DataFrame,
    key: str,
    quota_rule: Callable[[dict[int, int]], dict[int, int]],
    stratum: str | None,
    seed: int = 42,
    purpose: str = "sample",
) -> DataFrame:
    """Adds ``_chosen``: true for the ``quota`` rows of each stratum with the smallest (hash, key).

    ``quota_rule`` maps the row count of every stratum to its quota (without strata there
    is one stratum, 0). The input is read once: the stratum sizes come from the same small
    bucket-count table that locates each stratum's boundary bucket. Keys must be unique.
    """
    if stratum is None:
        out = choose_smallest(df.withColumn("_s", F.lit(0)), key, quota_rule, "_s", seed, purpose)
        return out.drop("_s")
    strat = [stratum]
    spark = df.sparkSession
    hashed = materialize(_with_hash(df, key, seed, purpose))
    # At most 2^BUCKET_BITS rows per stratum.
    counts = materialize(hashed.groupBy(*strat, "_b").agg(F.count(F.lit(1)).alias("_n")))
    totals = {int(r[0]): int(r[1]) for r in counts.groupBy(*strat).agg(F.sum("_n")).collect()}
    quotas = spark.createDataFrame(
        sorted((int(s), int(q)) for s, q in quota_rule(totals).items()), f"{stratum} int, quota long"
    )
    w = Window.partitionBy(*strat).orderBy("_b")
    counts = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    counts = counts.join(F.broadcast(quotas), strat, "inner")
    # The bucket holding the quota-th row: rows before it are all chosen, rows after it none.
    boundary = counts.where(
        (F.col("_before") < F.col("quota")) & (F.col("_before") + F.col("_n") >= F.col("quota"))
    ).select(*strat, F.col("_b").alias("_b_star"), (F.col("quota") - F.col("_before")).alias("_need"))
    bounds = quotas.join(boundary, strat, "left")
    n_buckets = 1 << BUCKET_BITS
    bounds = bounds.select(
        *strat,
        F.when(F.col("quota") <= 0, F.lit(-1)).otherwise(F.coalesce(F.col("_b_star"), F.lit(n_buckets))).alias("_b_star"),
        F.coalesce(F.col("_need"), F.lit(0)).alias("_need"),
    )
    # One row per stratum.
    tagged = hashed.join(F.broadcast(bounds), strat, "inner")
    decided = tagged.where(F.col("_b") != F.col("_b_star")).withColumn("_chosen", F.col("_b") < F.col("_b_star"))
    edge = tagged.where(F.col("_b") == F.col("_b_star"))
    rank = F.row_number().over(Window.partitionBy(*strat, "_b").orderBy("_h", key))
    edge = edge.withColumn("_chosen", rank <= F.col("_need"))
    return decided.unionByName(edge).drop("_h", "_b", "_b_star", "_need")


def stratified_quotas(totals: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ``ceil(test_size * n)`` in all, ``floor(T * n_c / n)`` per class, and
    the rows still missing one each to the largest remainders, ties to the lower label."""
    class_counts = sorted(totals.items())
    n = sum(c for _l, c in class_counts)
    t = math.ceil(round(test_size * n, 9))
    base = {lab: (t * c) // n for lab, c in class_counts} if n else {}
    rem = sorted(class_counts, key=lambda lc: (-((t * lc[1]) % n) if n else 0, lc[0]))
    missing = t - sum(base.values())
    for lab, _c in rem[:missing]:
        base[lab] += 1
    return base


def stratified_split(
    df: DataFrame, key: str = "case_id", label: str = "label", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """80/20 split that keeps the class ratio: ``(key, label, split)`` with split ``train`` or ``test``.

    The test set has ``ceil(test_size * n)`` rows, shared out by :func:`stratified_quotas`
    in integers from the per-class counts.
    """
    rows = df.select(key, F.col(label).cast("int").alias(label))
    chosen = choose_smallest(rows, key, lambda totals: stratified_quotas(totals, test_size), label, seed, "split")
    return chosen.select(key, label, F.when(F.col("_chosen"), "test").otherwise("train").alias("split"))


def random_split(
    df: DataFrame, key: str = "case_id", label: str = "label", train_size: float = 0.8, seed: int = 42
) -> DataFrame:
    """Split without strata: exactly ``floor(train_size * n)`` train rows."""

    def quota(totals: dict[int, int]) -> dict[int, int]:
        return {0: math.floor(round(train_size * sum(totals.values()), 9))}

    chosen = choose_smallest(df.select(key, label), key, quota, None, seed, "random_split")
    return chosen.select(key, F.col(label).cast("int"), F.when(F.col("_chosen"), "train").otherwise("test").alias("split"))


def sample_rows(df: DataFrame, key: str = "case_id", n: int = 1000, seed: int = 42, purpose: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same seed and input."""
    return choose_smallest(df, key, lambda _totals: {0: n}, None, seed, purpose).where(F.col("_chosen")).drop("_chosen")


def sample_cases(log: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """All events of ``min(n, cases)`` cases drawn without replacement."""
    cases = log.select("case_id").distinct()
    chosen = sample_rows(cases, "case_id", n, seed, "sample_cases")
    chosen = F.broadcast(chosen) if n <= MAX_BROADCAST_KEYS else chosen
    return log.join(chosen, "case_id", "left_semi")
