"""Jobs that check the fine log against given Petri nets (``net_places``, ``net_transitions``, ``net_arcs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import conformance as CF
from tracelake.operators import deviations as D
from tracelake.operators import sampling as S
from tracelake.sources.tables import read_fine_log, read_named


def _nets(spark: SparkSession, data_dir: str):
    return (
        read_named(spark, data_dir, "net_places"),
        read_named(spark, data_dir, "net_transitions"),
        read_named(spark, data_dir, "net_arcs"),
    )


def token_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case of the log replayed on every given net."""
    return CF.token_replay(read_fine_log(spark, data_dir), *_nets(spark, data_dir))


def log_fitness(spark: SparkSession, data_dir: str) -> DataFrame:
    return CF.log_fitness(token_replay(spark, data_dir))


def sampled_fitness(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Share of fitting cases per net, estimated from ``min(n, cases)`` randomly drawn cases."""
    sample = S.sample_cases(read_fine_log(spark, data_dir), n=n, seed=seed)
    replayed = CF.token_replay(sample, *_nets(spark, data_dir))
    return CF.log_fitness(replayed).select("net_id", "perc_fit_traces", "n_cases")


def replay_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which activities, and how often short of the end, the cases of the log leave each given net."""
    return D.replay_deviations(read_fine_log(spark, data_dir), *_nets(spark, data_dir))
