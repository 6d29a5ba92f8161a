"""Splitting a huge case into ordered segments must not change any ordered result."""

import os

from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tracelake.operators import conformance as CF
from tracelake.operators import log as L
from tracelake.operators import markov as MK
from tracelake.operators.cases import label_cases
from tracelake.sources.tables import read_fine_log, read_named

# Small enough that the catch-all case of the test log is split into many segments.
TINY = 300


def test_positions_and_successors_survive_splitting(spark, sf001):
    log = read_fine_log(spark, sf001)
    plain = spark_rows(L.next_events(log))
    split = spark_rows(L.next_events(log, hot_case_rows=TINY))
    assert plain == split
    assert spark_rows(L.event_positions(log)) == spark_rows(L.event_positions(log, hot_case_rows=TINY))


def test_positions_have_no_gaps_in_a_split_case(spark, sf001):
    log = read_fine_log(spark, sf001)
    pos = L.event_positions(log, hot_case_rows=TINY).where("case_id = 'N0'")
    got = sorted(r[0] for r in pos.select("event_position").collect())
    assert got == list(range(1, len(got) + 1))
    assert len(got) > 10 * TINY


def test_transition_times_survive_splitting(spark, sf001):
    log = read_fine_log(spark, sf001)
    assert spark_rows(L.transition_times(log)) == spark_rows(L.transition_times(log, hot_case_rows=TINY))


def test_markov_chain_survives_splitting(spark, sf001):
    log = read_fine_log(spark, sf001)
    labels = label_cases(log)
    plain = spark_rows(MK.markov_transitions(log, labels))
    split = spark_rows(MK.markov_transitions(log, labels, hot_case_rows=TINY))
    assert plain == split


def test_token_replay_survives_splitting(spark, sf001):
    log = read_fine_log(spark, sf001)
    nets = [read_named(spark, sf001, t) for t in ("net_places", "net_transitions", "net_arcs")]
    plain = spark_rows(CF.token_replay(log, *nets))
    split = spark_rows(CF.token_replay(log, *nets, hot_case_rows=TINY))
    assert plain == split


def test_many_hot_cases_take_the_join_path(spark, sf001, monkeypatch):
    from tracelake.operators import ordering as O

    log = read_fine_log(spark, sf001)
    monkeypatch.setattr(O, "MAX_LITERAL_HOT_CASES", 2)
    cold, hot_rows, n_hot, _n_rows = O.split_hot(log, hot_case_rows=5)
    assert n_hot > 2
    assert cold.count() + hot_rows.count() == log.count()
    assert cold.join(hot_rows.select("case_id").distinct(), "case_id", "left_semi").count() == 0
    assert spark_rows(L.next_events(log)) == spark_rows(L.next_events(log, hot_case_rows=5))


def test_sampled_detection_finds_the_catch_all_case(spark, sf001):
    from tracelake.operators import ordering as O

    log = read_fine_log(spark, sf001)
    biggest = log.groupBy("case_id").count().orderBy(F.desc("count")).first()
    threshold = biggest["count"] // 4
    assert O.HOT_SAMPLE_ROWS / threshold < 1.0
    hot = {r["case_id"]: r["n"] for r in O.hot_cases(log, threshold).collect()}
    assert biggest["case_id"] in hot
    # The scaled-up count is an estimate of the true size.
    assert abs(hot[biggest["case_id"]] - biggest["count"]) < 0.5 * biggest["count"]
