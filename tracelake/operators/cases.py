"""Case-level operators: outcome labels, lengths, cohorts and label joins.

Every per-case aggregate here is a ``groupBy("case_id")`` whose partial aggregation runs
before the shuffle, so a case with billions of events sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions import days_between
from tracelake.session import pinned

# Outcome rules in priority order: the first activity that occurs anywhere in the case decides.
# Payment means the fine was paid (label 0); sending it to credit collection gives label 1.
DEFAULT_RULES: list[tuple[str, int]] = [("Payment", 0), ("Send for Credit Collection", 1)]
OPEN_LABEL = -1

# Display names of the outcome classes.
LABEL_NAMES = {0: "payment", 1: "collection"}


def _label_expr(flags: list[Column], rules: list[tuple[str, int]]) -> Column:
    expr = None
    for flag, (_activity, label) in zip(flags, rules):
        expr = F.when(flag, F.lit(label)) if expr is None else expr.when(flag, F.lit(label))
    return expr.otherwise(F.lit(OPEN_LABEL)).cast("int")


def label_cases(log: DataFrame, rules: list[tuple[str, int]] | None = None, with_length: bool = False) -> DataFrame:
    """Labels every case by membership of outcome activities (exact text), first rule winning.

    Position does not matter: a payment after a collection still gives 0. Cases matching
    no rule are open (-1).
    """
    rules = rules or DEFAULT_RULES
    aggs = [F.bool_or(F.col("activity") == F.lit(a)).alias(f"_r{i}") for i, (a, _l) in enumerate(rules)]
    aggs.append(F.count(F.lit(1)).alias("total_length"))
    per_case = log.groupBy("case_id").agg(*aggs)
    cols = [F.col("case_id"), _label_expr([F.col(f"_r{i}") for i in range(len(rules))], rules).alias("label")]
    if with_length:
        cols.append(F.col("total_length"))
    return per_case.select(*cols)


def completed_cases(cases: DataFrame) -> DataFrame:
    """Drops open cases (label -1)."""
    return cases.where(F.col("label") != F.lit(OPEN_LABEL))


def label_distribution(cases: DataFrame) -> DataFrame:
    """Completed cases per named outcome class."""
    name = F.when(F.col("label") == 0, F.lit(LABEL_NAMES[0])).when(F.col("label") == 1, F.lit(LABEL_NAMES[1]))
    return (
        completed_cases(cases)
        .groupBy("label")
        .agg(F.count_distinct("case_id").alias("n_cases"))
        .select(F.col("label").cast("int"), name.alias("name"), F.col("n_cases").cast("bigint"))
    )


def case_lengths(log: DataFrame) -> DataFrame:
    """Events per case, counting exact copies and rows without a time."""
    return log.groupBy("case_id").agg(F.count(F.lit(1)).alias("total_length"))


def case_table(log: DataFrame, rules: list[tuple[str, int]] | None = None) -> DataFrame:
    """``case_id, label, total_length`` from one aggregation."""
    return label_cases(log, rules, with_length=True)


def full_prefix_cases(log: DataFrame, k: int = 2, rules=None) -> DataFrame:
    """Completed cases with at least k events, so their k-event prefix is complete."""
    cases = completed_cases(case_table(log, rules))
    return cases.where(F.col("total_length") >= F.lit(k)).select("case_id", "total_length", "label")


def ongoing_cases(log: DataFrame, k: int = 5, rules=None) -> DataFrame:
    """Completed cases with more than k events (the outcome may still lie in the prefix)."""
    cases = completed_cases(case_table(log, rules))
    return cases.where(F.col("total_length") > F.lit(k)).select("case_id", "total_length", "label")


def cohort_sizes(log: DataFrame, k: int = 5, rules=None) -> DataFrame:
    """Cases left after each filter: all, completed, completed and longer than k."""
    cases = case_table(log, rules)
    done = F.col("label") != F.lit(OPEN_LABEL)
    return cases.agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(done).alias("n_completed"),
        F.count_if(done & (F.col("total_length") > F.lit(k))).alias("n_ongoing"),
    )


def distinct_cases(log: DataFrame) -> DataFrame:
    """Each case id once."""
    return log.select("case_id").distinct()


def attach_labels(log: DataFrame, cases: DataFrame) -> DataFrame:
    """Inner join of events with their case's label; events of open cases fall out.

    The labels are pinned first: adaptive execution splits a case that holds a large share of the
    events only if the other side of the join is no aggregate.
    """
    return log.join(pinned(completed_cases(cases).select("case_id", "label")), "case_id", "inner")


def filter_cases(df: DataFrame, case_ids: DataFrame) -> DataFrame:
    """Keeps rows whose case is in ``case_ids`` (a semi-join)."""
    return df.join(case_ids.select("case_id"), "case_id", "left_semi")


def class_weight(cases: DataFrame) -> DataFrame:
    """Negatives over positives, for weighting the positive class; null without positives."""
    agg = cases.agg(
        F.count_if(F.col("label") == 0).alias("n_neg"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
    )
    return agg.select(
        F.col("n_neg").cast("bigint"),
        F.col("n_pos").cast("bigint"),
        F.try_divide(F.col("n_neg").cast("double"), F.col("n_pos").cast("double")).alias("pos_weight"),
    )


def case_durations(log: DataFrame, rules: list[tuple[str, int]] | None = None) -> DataFrame:
    """Throughput time per case: first to last timed event, in days, with the case's outcome label.

    Label, event count and time span come from one partially aggregated
    ``groupBy("case_id")``, so the log is scanned and shuffled once and no per-case table
    is joined back. Rows without a time count as events but not towards the span; a case
    with no timed event has a null duration.
    """
    rules = rules or DEFAULT_RULES
    flags = [F.bool_or(F.col("activity") == F.lit(a)).alias(f"_r{i}") for i, (a, _l) in enumerate(rules)]
    per_case = log.groupBy("case_id").agg(
        *flags,
        F.count(F.lit(1)).alias("n_events"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
    )
    return per_case.select(
        "case_id",
        _label_expr([F.col(f"_r{i}") for i in range(len(rules))], rules).alias("label"),
        F.col("n_events").cast("bigint"),
        "start_ts",
        "end_ts",
        days_between(F.col("start_ts"), F.col("end_ts")).alias("duration_days"),
    )


def case_duration_summary(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per outcome label (open cases included): cases, exact mean days and approximate percentiles.

    The percentiles come from one mergeable ``percentile_approx`` sketch per label, so a
    label holding most of the cases costs no more memory than a rare one; with
    ``accuracy`` a, the rank error is at most n / a.
    """
    return (
        durations.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n_cases"),
            F.count("duration_days").alias("n_timed"),
            F.avg("duration_days").alias("avg_days"),
            F.percentile_approx("duration_days", [0.5, 0.9], accuracy).alias("_q"),
            F.max("duration_days").alias("max_days"),
        )
        .select(
            "label",
            F.col("n_cases").cast("bigint"),
            F.col("n_timed").cast("bigint"),
            "avg_days",
            F.col("_q")[0].alias("p50_days"),
            F.col("_q")[1].alias("p90_days"),
            "max_days",
        )
    )
