"""The approximate overview, pair quantiles and variant heavy hitters against exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from tracelake.operators import explore as E
from tracelake.operators import log as L
from tracelake.sources.tables import read_fine_log


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, data_root):
    return read_fine_log(spark, os.path.join(data_root, request.param)).cache()


def test_overview_within_error(log):
    exact = E.log_overview(log).first()
    approx = E.approx_log_overview(log, rsd=0.01).first()
    assert approx["n_events"] == exact["n_events"]
    for a, e in (("n_cases_approx", "n_cases"), ("n_activities_approx", "n_activities")):
        assert abs(approx[a] - exact[e]) <= max(1, 0.05 * exact[e])


def test_pair_quantiles_within_rank_error(log):
    accuracy = 10_000
    q = L.transition_time_quantiles(log, accuracy=accuracy)
    pairs = L.directly_follows_pairs(log).where(F.col("days").isNotNull())
    keys = ["activity", "next_activity"]
    joined = pairs.join(q, keys, "inner").groupBy(*keys, "n", "p50_days", "p90_days").agg(
        F.count_if(F.col("days") < F.col("p50_days")).alias("lt50"),
        F.count_if(F.col("days") <= F.col("p50_days")).alias("le50"),
        F.count_if(F.col("days") < F.col("p90_days")).alias("lt90"),
        F.count_if(F.col("days") <= F.col("p90_days")).alias("le90"),
        F.count(F.lit(1)).alias("m"),
    )
    rows = joined.collect()
    assert len(rows) == q.count() > 0
    exact_n = {(r["activity"], r["next_activity"]): r["count"] for r in pairs.groupBy(*keys).count().collect()}
    assert {(r["activity"], r["next_activity"]): r["n"] for r in rows} == exact_n
    for r in rows:
        n = r["m"]
        err = n / accuracy + 1
        assert r["lt50"] <= 0.5 * n + err and r["le50"] >= 0.5 * n - err
        assert r["lt90"] <= 0.9 * n + err and r["le90"] >= 0.9 * n - err
