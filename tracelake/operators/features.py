"""Prefix features for outcome prediction.

The forest reads the first k events of a completed case as the largest amount seen so far
plus a count per activity; the sequence model reads the activity ids of the first k events.
Prefixes use a window group limit, so each task forwards at most k rows per case; case
labels and lengths come from a partially aggregated ``groupBy``. Both results are
hash-partitioned on ``case_id``, so joining them needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions import fill_missing, pad_sequence
from tracelake.operators.cases import DEFAULT_RULES, OPEN_LABEL, case_table, completed_cases
from tracelake.operators.log import prefix_events
from tracelake.operators.ordering import TIME_ORDER, order_key
from tracelake.session import pinned

def _counts_map(acts: Column) -> Column:
    """Activity -> count over a short array (at most k items), as a map."""
    return F.map_from_entries(
        F.transform(
            F.array_sort(F.array_distinct(acts)),
            lambda a: F.struct(a.alias("key"), F.size(F.filter(acts, lambda x: x == a)).cast("bigint").alias("value")),
        )
    )


def prefix_summary(log: DataFrame, k: int) -> DataFrame:
    """Per case: the first k activities in time order, their largest amount (missing as 0) and their count."""
    pre = prefix_events(log, k, columns=["case_id", "activity", "amount", "ts", "seq"])
    items = F.array_sort(F.collect_list(F.struct(F.col("event_position").alias("p"), F.col("activity").alias("a"))))
    return pre.groupBy("case_id").agg(
        F.transform(items, lambda x: x.getField("a")).alias("prefix"),
        F.max(fill_missing(F.col("amount"), 0.0)).alias("amount"),
        F.count(F.lit(1)).alias("prefix_length"),
    )


def _eligible(log: DataFrame, rules, min_length: int) -> DataFrame:
    cases = completed_cases(case_table(log, rules))
    return cases.where(F.col("total_length") >= F.lit(min_length)).select("case_id", "label", "total_length")


def prefix_max_amount(log: DataFrame, k: int = 2, rules=None) -> DataFrame:
    """Largest parsed amount among the first k events of each completed case with at least k events."""
    feats = forest_features(log, k, rules)
    return feats.select("case_id", "amount")


def forest_features(log: DataFrame, k: int = 2, rules=None) -> DataFrame:
    """One row per completed case with at least k events: prefix max amount, activity counts and label.

    ``counts`` maps each activity of the prefix to how often it occurs there (nonzero only).
    """
    rules = rules or DEFAULT_RULES
    cases = _eligible(log, rules, k)
    pre = prefix_summary(log, k)
    joined = pre.join(cases, "case_id", "inner")
    return joined.select(
        "case_id",
        F.col("amount").cast("double").alias("amount"),
        _counts_map(F.col("prefix")).alias("counts"),
        F.col("label").cast("int"),
    )


def open_case_features(log: DataFrame, k: int = 2, rules=None) -> DataFrame:
    """The features of :func:`forest_features` for cases that are still open, without a label."""
    cases = case_table(log, rules or DEFAULT_RULES).where((F.col("label") == OPEN_LABEL) & (F.col("total_length") >= k))
    joined = prefix_summary(log, k).join(cases.select("case_id"), "case_id")
    return joined.select("case_id", F.col("amount").cast("double").alias("amount"), _counts_map(F.col("prefix")).alias("counts"))


def activity_counts(log: DataFrame, k: int = 2, rules=None) -> DataFrame:
    """Long form of the prefix crosstab: one row per (case, activity) with a nonzero count."""
    feats = forest_features(log, k, rules)
    return feats.select("case_id", F.explode("counts").alias("activity", "n"))


def feature_names(features: DataFrame) -> list[str]:
    """The forest's feature order: ``amount`` first, then every activity seen in a prefix, in binary order.

    Collects the distinct activity names only (a vocabulary, not data rows).
    """
    acts = (
        features.select(F.explode(F.map_keys("counts")).alias("activity"))
        .distinct()
        .orderBy("activity")
        .collect()
    )
    return ["amount"] + [r["activity"] for r in acts]


def feature_labels(features: list[str]) -> list[str]:
    """Unique names for reports: an activity called like the leading feature (``amount``) is marked as one."""
    return [f"{f} (activity)" if i and f == features[0] else f for i, f in enumerate(features)]


def activity_vocabulary(log: DataFrame, cases: DataFrame) -> DataFrame:
    """Numbers activities from 1 by first appearance over the given cases.

    Events are ordered by case id (binary), time (nulls last), then recorded order. Each
    (case, activity) first keeps its earliest event (partial aggregation), the case filter
    joins those few rows, and the numbering runs on one row per activity.
    """
    first_seen = log.groupBy("case_id", "activity").agg(F.min(order_key(TIME_ORDER)).alias("_k"))
    first_seen = first_seen.join(cases.select("case_id"), "case_id", "left_semi")
    per_act = first_seen.groupBy("activity").agg(F.min(F.struct(F.col("case_id"), F.col("_k"))).alias("_first"))
    return per_act.select(
        "activity", F.row_number().over(Window.orderBy(F.col("_first"))).cast("int").alias("act_id")
    )


def _vocab_join(df: DataFrame, vocab: DataFrame, on: str = "activity") -> DataFrame:
    """Left join with the vocabulary, computed once.

    The vocabulary's size is only known once it is built, so the choice is left to adaptive
    execution: after the vocabulary stage runs, a result under
    ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, and a larger one is shuffled and
    joined (with skewed activities split). Counting it first would build it twice.
    """
    return df.join(vocab, on, "left")


def encode_activities(log: DataFrame, vocab: DataFrame) -> DataFrame:
    """Looks up each event's activity id; activities outside the vocabulary get 0."""
    out = _vocab_join(log, vocab)
    return out.withColumn("act_id", F.coalesce(F.col("act_id"), F.lit(0)).cast("int"))


def _sequence_rows(
    log: DataFrame, cases: DataFrame, vocab: DataFrame, k: int, pad: bool, exclude: list[str] | None = None
) -> DataFrame:
    pre = prefix_summary(log, k).select("case_id", "prefix")
    joined = pre.join(cases, "case_id", "inner")
    if exclude:
        joined = joined.where(~F.arrays_overlap(F.col("prefix"), F.array(*[F.lit(a) for a in exclude])))
    # Explode the short prefix, look ids up in the broadcast vocabulary, regroup in order.
    exploded = joined.select("case_id", "label", F.posexplode("prefix").alias("pos", "activity"))
    enc = encode_activities(exploded, vocab)
    ids = F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col("act_id")))), lambda x: x.getField("act_id")
    )
    seqs = enc.groupBy("case_id", "label").agg(ids.alias("act_ids"))
    if pad:
        seqs = seqs.withColumn("act_ids", pad_sequence(F.col("act_ids"), k))
    return seqs.select("case_id", F.col("act_ids").cast("array<int>"), F.col("label").cast("int"))


def lstm_sequences(log: DataFrame, k: int = 5, rules=None) -> tuple[DataFrame, DataFrame]:
    """First k activity ids of each completed case with more than k events, and the vocabulary used."""
    cases = _eligible(log, rules, k + 1)
    vocab = pinned(activity_vocabulary(log, cases))  # both results need it, and it takes a pass over the log
    return _sequence_rows(log, cases, vocab, k, pad=False), vocab


def padded_sequences(log: DataFrame, k: int = 5, rules=None) -> tuple[DataFrame, DataFrame]:
    """First k activity ids of every completed case, padded with 0 on the right, and the vocabulary."""
    cases = _eligible(log, rules, 1)
    vocab = pinned(activity_vocabulary(log, cases))
    return _sequence_rows(log, cases, vocab, k, pad=True), vocab


def leak_free_sequences(log: DataFrame, k: int = 5, rules=None) -> DataFrame:
    """Sequence rows whose first k activities hold no outcome activity; ids are not renumbered."""
    rules = rules or DEFAULT_RULES
    cases = _eligible(log, rules, k + 1)
    vocab = activity_vocabulary(log, cases)
    return _sequence_rows(log, cases, vocab, k, pad=False, exclude=[a for a, _l in rules])


def encoded_events(log: DataFrame, k: int = 5, rules=None) -> DataFrame:
    """Events of all completed cases with the id of the k-model vocabulary (0 when outside it)."""
    rules = rules or DEFAULT_RULES
    vocab_cases = _eligible(log, rules, k + 1)
    vocab = activity_vocabulary(log, vocab_cases)
    done = pinned(completed_cases(case_table(log, rules)).select("case_id"))
    events = log.join(done, "case_id", "left_semi").select("case_id", "seq", "activity")
    return encode_activities(events, vocab).select("case_id", "seq", "activity", "act_id")
