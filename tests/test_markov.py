"""Synthetic traces drawn from a successor chain: every walk obeys the chain, stops by the
rules, and successors are drawn with their share of the counts."""

import math

import pytest
from pyspark.sql import functions as F

from tracelake.operators import markov as MK

# Successor counts; a null successor is the end of the case.
CHAIN = [
    ("Create Fine", "Send Fine", 3),
    ("Create Fine", "Payment", 1),
    ("Send Fine", "Payment", 2),
    ("Send Fine", "Create Fine", 2),
    ("Payment", None, 5),
    ("Payment", "Dead End", 1),
]


def _chain(spark):
    return spark.createDataFrame(CHAIN, "activity string, next_activity string, n bigint")


@pytest.fixture(params=[MK.MAX_CHAIN_PAIRS, 0], ids=["map", "joins"])
def both_ways(request, monkeypatch):
    """Runs a test with the chain sent to every task, and again with the chain joined at each step."""
    monkeypatch.setattr(MK, "MAX_CHAIN_PAIRS", request.param)


def test_walks_follow_the_chain_and_stop_by_the_rules(spark, both_ways):
    traces = MK.generate_traces(spark, _chain(spark), n=3000, start="Create Fine", max_length=6, seed=7).collect()
    succ = {}
    for a, b, _n in CHAIN:
        succ.setdefault(a, set()).add(b)
    assert len(traces) == 3000
    assert len({t["case_id"] for t in traces}) == 3000
    assert {t["case_id"] for t in traces[:3]} <= {f"SYNTH_{i}" for i in range(1, 3001)}
    for t in traces:
        acts = t["activities"]
        assert acts[0] == "Create Fine"
        assert 1 <= len(acts) <= 6
        for a, b in zip(acts, acts[1:]):
            assert b in succ[a]
        last = acts[-1]
        if len(acts) < 6:
            # A walk ends early only at an activity without successors or one that can end.
            assert last not in succ or None in succ[last]


def test_draws_follow_the_counts(spark, both_ways):
    n = 20000
    traces = MK.generate_traces(spark, _chain(spark), n=n, max_length=2, seed=3)
    second = {r["a"]: r["c"] for r in traces.selectExpr("activities[1] as a").groupBy("a").count().withColumnRenamed("count", "c").collect()}
    assert sum(second.values()) == n
    p = 3 / 4
    sd = math.sqrt(n * p * (1 - p))
    assert abs(second["Send Fine"] - n * p) < 4 * sd
    # The end is drawn with its share too: Payment ends 5 times in 6.
    walks = MK.generate_traces(spark, _chain(spark), n=n, start="Payment", max_length=5, seed=3)
    lengths = {r["l"]: r["count"] for r in walks.selectExpr("size(activities) as l").groupBy("l").count().collect()}
    assert set(lengths) == {1, 2}
    q = 1 / 6
    assert abs(lengths[2] - n * q) < 4 * math.sqrt(n * q * (1 - q))


def test_generation_is_reproducible_and_partition_free(spark):
    a = MK.generate_traces(spark, _chain(spark), n=500, seed=42).collect()
    b = MK.generate_traces(spark, _chain(spark), n=500, seed=42).repartition(5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = MK.generate_traces(spark, _chain(spark), n=500, seed=43).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_edge_starts(spark, both_ways):
    empty = spark.createDataFrame([], "activity string, next_activity string, n bigint")
    got = MK.generate_traces(spark, empty, n=3, start="Create Fine").collect()
    assert [r["activities"] for r in got] == [["Create Fine"]] * 3
    one = MK.generate_traces(spark, _chain(spark), n=4, max_length=1).collect()
    assert all(r["activities"] == ["Create Fine"] for r in one)
    unknown = MK.generate_traces(spark, _chain(spark), n=2, start="Appeal").collect()
    assert all(r["activities"] == ["Appeal"] for r in unknown)


def test_a_chain_of_very_many_pairs(spark):
    # Made up for the test: one activity with 150,000 successors, from which every walk goes on to the end.
    i = F.col("id")
    wide = spark.range(150_000).select(F.lit("Create Fine").alias("activity"), F.concat(F.lit("a"), i).alias("next_activity"), (i % 3 + 1).alias("n"))
    ends = wide.select(F.col("next_activity").alias("activity"), F.lit(None).cast("string").alias("next_activity"), F.lit(1).cast("long").alias("n"))
    traces = [r.activities for r in MK.generate_traces(spark, wide.union(ends), n=2000, max_length=4).collect()]
    assert len(traces) == 2000 and {len(t) for t in traces} == {2}
    assert len({t[1] for t in traces}) > 1900


def test_synthetic_log_positions(spark):
    traces = spark.createDataFrame(
        [("SYNTH_1", ["a", "b", "a"]), ("SYNTH_2", ["c"])], "case_id string, activities array<string>"
    )
    rows = sorted(tuple(r) for r in MK.synthetic_log(traces).collect())
    assert rows == [("SYNTH_1", "a", 1), ("SYNTH_1", "a", 3), ("SYNTH_1", "b", 2), ("SYNTH_2", "c", 1)]


def test_chain_counts_with_an_end_named_activity(spark):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    log = spark.createDataFrame(
        [
            ("k1", "A", t, 1, None), ("k1", "END", t, 2, None), ("k1", "Payment", t, 3, None),
            ("k2", "A", t, 4, None), ("k2", "Payment", t, 5, None),
            ("k3", "A", t, 6, None),
        ],
        "case_id string, activity string, ts timestamp, seq long, amount double",
    )
    cases = spark.createDataFrame([("k1", 0), ("k2", 0), ("k3", -1)], "case_id string, label int")
    got = {(r["activity"], r["next_activity"]): (r["n"], r["probability"]) for r in MK.markov_transitions(log, cases).collect()}
    assert got == {
        ("A", "END"): (1, 0.5),
        ("A", "Payment"): (1, 0.5),
        ("END", "Payment"): (1, 1.0),
        ("Payment", None): (2, 1.0),
    }
