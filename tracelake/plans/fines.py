"""Jobs over the road-fine event table: each reads ``<data_dir>/fine_events.parquet`` and returns a DataFrame.

A fine is a case; its events run from creation to payment, collection or dismissal.
The raw table is mapped onto the standard event log first (rows without a case or an
activity dropped, exact copies kept, amounts parsed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import cases as C
from tracelake.operators import explore as E
from tracelake.operators import features as FT
from tracelake.operators import log as L
from tracelake.operators import markov as MK
from tracelake.operators import process_map as PM
from tracelake.operators import sampling as S
from tracelake.operators import variants as V
from tracelake.session import materialize, output_dir
from tracelake.sources.tables import read_fine_log, read_named, validate_fine_events


def fine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fine_log(spark, data_dir)


def standardize_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fine table as the standard event log, with the office code kept as ``resource``."""
    return read_fine_log(spark, data_dir, with_resource=True).select(
        "case_id", "activity", "ts", "seq", "amount", "resource"
    )


def validate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw fine table that break each basic rule of an event log."""
    return validate_fine_events(read_named(spark, data_dir, "fine_events"))


def case_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.case_traces(fine_log(spark, data_dir))


def label_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.label_cases(fine_log(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.label_distribution(C.label_cases(fine_log(spark, data_dir)))


def case_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.case_lengths(fine_log(spark, data_dir))


def full_prefix_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.full_prefix_cases(fine_log(spark, data_dir), k=2)


def ongoing_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ongoing_cases(fine_log(spark, data_dir), k=5)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cohort_sizes(fine_log(spark, data_dir), k=5)


def distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_cases(fine_log(spark, data_dir))


def labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    log = fine_log(spark, data_dir)
    out = C.attach_labels(log, C.label_cases(log))
    return out.select("case_id", "activity", "ts", "seq", "label")


def log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.log_overview(fine_log(spark, data_dir))


def approx_log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_log_overview(fine_log(spark, data_dir))


def activity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.activity_frequency(fine_log(spark, data_dir))


def amounts_below(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.amounts_below(fine_log(spark, data_dir), upper=300.0)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.amount_histogram(fine_log(spark, data_dir), upper=300.0, bins=30)


def event_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.event_positions(fine_log(spark, data_dir))


def prefix_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.prefix_events(fine_log(spark, data_dir), k=2).withColumn(
        "event_position", F.col("event_position").cast("int")
    )


def next_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.next_events(fine_log(spark, data_dir))


def directly_follows_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.directly_follows_pairs(fine_log(spark, data_dir)).drop("micros")


def transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.transition_times(fine_log(spark, data_dir))


def bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten transitions with the longest mean duration."""
    return L.bottlenecks(fine_log(spark, data_dir), k=10)


def bottlenecks_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    log = fine_log(spark, data_dir)
    return L.bottlenecks_by_outcome(log, C.label_cases(log))


def transition_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.transition_time_quantiles(fine_log(spark, data_dir))


def sorted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.sort_log(fine_log(spark, data_dir))


def variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.variants(fine_log(spark, data_dir))


def top_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.top_variants(fine_log(spark, data_dir), k=10)


def happy_path_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.filter_top_variants(fine_log(spark, data_dir), k=10).select("case_id", "activity", "ts", "seq")


def variant_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.variant_outcomes(fine_log(spark, data_dir))


def variant_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.variant_heavy_hitters(fine_log(spark, data_dir), support=0.01)


def prefix_max_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.prefix_max_amount(fine_log(spark, data_dir), k=2)


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.activity_counts(fine_log(spark, data_dir), k=2)


def forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.forest_features(fine_log(spark, data_dir), k=2)


def activity_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    log = fine_log(spark, data_dir)
    return FT.activity_vocabulary(log, C.ongoing_cases(log, k=5))


def encoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.encoded_events(fine_log(spark, data_dir), k=5)


def lstm_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.lstm_sequences(fine_log(spark, data_dir), k=5)[0]


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.padded_sequences(fine_log(spark, data_dir), k=5)[0]


def leak_free_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.leak_free_sequences(fine_log(spark, data_dir), k=5)


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.class_weight(C.ongoing_cases(fine_log(spark, data_dir), k=5))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of the forest's cases; which cases have features follows from their length and label alone."""
    return S.stratified_split(C.full_prefix_cases(fine_log(spark, data_dir), k=2).select("case_id", "label"), test_size=0.2, seed=42)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of the sequence model's cases, those longer than its prefixes."""
    return S.random_split(C.ongoing_cases(fine_log(spark, data_dir), k=5).select("case_id", "label"), train_size=0.8, seed=42)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    done = C.completed_cases(C.label_cases(fine_log(spark, data_dir)))
    return S.sample_rows(done.select("case_id", "label"), "case_id", n=1000, seed=42)


def sample_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sample_cases(fine_log(spark, data_dir), n=2000, seed=42).select("case_id", "activity", "ts", "seq")


def markov_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    log = fine_log(spark, data_dir)
    return MK.markov_transitions(log, C.label_cases(log))


def generate_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    log = fine_log(spark, data_dir)
    chain = MK.markov_transitions(log, C.label_cases(log))
    return MK.generate_traces(spark, chain, n=1000, start="Create Fine", max_length=20, seed=42)


def synthetic_event_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Generated traces as an event log, also stored as CSV with the XES column names."""
    traces = materialize(generate_traces(spark, data_dir))
    out = MK.synthetic_log(traces)
    MK.write_log_csv(out, out_path or output_dir(spark, "synthetic_event_log"))
    return out


def case_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    log = fine_log(spark, data_dir)
    return C.case_durations(log)


def case_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    log = fine_log(spark, data_dir)
    return C.case_duration_summary(C.case_durations(log))


def activity_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.activity_rework(fine_log(spark, data_dir))


def resource_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.resource_workload(read_fine_log(spark, data_dir, with_resource=True))


def process_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which activities follow which, how surely, and the links that every activity hangs on."""
    return PM.process_map(fine_log(spark, data_dir))
