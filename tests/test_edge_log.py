"""Operators on a small log built to hit the edge cases: ties, bad amounts, open cases,
file order differing from time order, a single-event case and an outcome inside the prefix."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracelake.operators import cases as C
from tracelake.operators import explore as E
from tracelake.operators import features as FT
from tracelake.operators import log as L
from tracelake.operators import markov as MK
from tracelake.sources.tables import to_event_log

CF, SF, N, AP, AL, P, CC = (
    "Create Fine", "Send Fine", "Notify", "Add Penalty", "Appeal", "Payment", "Send for Credit Collection",
)

ROWS = [
    ("K1", 1, CF, "2021-01-01", "35"), ("K1", 2, P, "2021-01-06", None),
    ("K10", 1, CF, "2021-01-01", "n/a"), ("K10", 2, SF, "2021-01-11", None), ("K10", 3, P, "2021-01-11", None),
    ("K2", 1, CF, "2021-01-01", "35"), ("K2", 2, SF, "2021-01-31", None), ("K2", 3, N, "2021-02-10", None),
    ("K2", 4, AP, "2021-04-11", "71.5"), ("K2", 5, CC, "2022-04-11", None),
    ("K3", 1, CF, "2021-01-01", "NaN"), ("K3", 2, SF, "2021-01-21", None),
    ("K4", 1, CF, "2021-01-01", "80"), ("K4", 2, SF, "2021-02-10", None), ("K4", 3, N, "2021-02-20", None),
    ("K4", 4, AP, "2021-04-21", "160"), ("K4", 5, P, "2021-05-01", None), ("K4", 6, CC, "2021-08-09", None),
    ("K5", 1, CF, "2021-01-01", "150"), ("K5", 2, SF, "2021-02-20", None), ("K5", 3, N, "2021-03-02", None),
    ("K5", 4, AL, "2021-03-22", None), ("K5", 5, AP, "2021-05-01", "300"), ("K5", 6, CC, "2021-11-17", None),
    ("K6", 1, P, "2021-01-01", None),
    ("K7", 1, P, "2021-01-04", None), ("K7", 2, CF, "2021-01-01", "22"),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for i, (case, seq, act, day, amount) in enumerate(ROWS):
        rows.append((case, seq + 100 * int(case[1:]), act, dt.datetime.fromisoformat(day), amount))
    raw = spark.createDataFrame(rows, "case_id string, seq long, activity string, ts timestamp, amount string")
    return to_event_log(raw)


def test_overview(log):
    r = E.log_overview(log).first()
    assert (r["n_events"], r["n_cases"], r["n_activities"]) == (27, 8, 7)


def test_activity_frequency(log):
    got = {r["activity"]: r["n_events"] for r in E.activity_frequency(log).collect()}
    assert got == {CF: 7, P: 5, SF: 5, AP: 3, N: 3, CC: 3, AL: 1}


def test_amount_histogram(log):
    got = {r["bin"]: r["n_events"] for r in E.amount_histogram(log).collect()}
    assert got == {2: 1, 3: 2, 7: 1, 8: 1, 15: 1, 16: 1}


def test_labels(log):
    got = {r["case_id"]: r["label"] for r in C.label_cases(log).collect()}
    assert got == {"K1": 0, "K10": 0, "K2": 1, "K3": -1, "K4": 0, "K5": 1, "K6": 0, "K7": 0}


def test_bottlenecks(log):
    got = {(r["activity"], r["next_activity"]): (r["n"], r["avg_days"]) for r in L.transition_times(log).collect()}
    expect = {(AP, CC): (2, 282.5), (P, CC): (1, 100), (N, AP): (2, 60), (AL, AP): (1, 40), (CF, SF): (5, 30),
              (N, AL): (1, 20), (AP, P): (1, 10), (SF, N): (3, 10), (CF, P): (2, 4), (SF, P): (1, 0)}
    assert got.keys() == expect.keys()
    for k, (n, d) in expect.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(d)
    top = L.bottlenecks(log, k=3).collect()
    assert [(r["rank"], r["activity"], r["next_activity"]) for r in top] == [(1, AP, CC), (2, P, CC), (3, N, AP)]
    assert top[0]["transition"] == f"{AP} ➡️ {CC}"


def test_pairs_are_events_minus_cases(log):
    assert L.directly_follows_pairs(log).count() == 27 - 8


def test_markov_chain(log):
    chain = MK.markov_transitions(log, C.label_cases(log))
    got = {(r["activity"], r["next_activity"]): r["n"] for r in chain.collect()}
    expect = {(CF, SF): 4, (CF, P): 1, (CF, None): 1, (SF, N): 3, (SF, P): 1, (N, AP): 2, (N, AL): 1, (AL, AP): 1,
              (AP, CC): 2, (AP, P): 1, (P, None): 3, (P, CF): 1, (P, CC): 1, (CC, None): 3}
    assert got == expect
    sums = chain.groupBy("activity").agg(F.sum("probability").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_prefix_features(log):
    got = {r["case_id"]: (r["amount"], dict(r["counts"]), r["label"]) for r in FT.forest_features(log, k=2).collect()}
    assert got == {
        "K1": (35.0, {CF: 1, P: 1}, 0),
        "K10": (0.0, {CF: 1, SF: 1}, 0),
        "K2": (35.0, {CF: 1, SF: 1}, 1),
        "K4": (80.0, {CF: 1, SF: 1}, 0),
        "K5": (150.0, {CF: 1, SF: 1}, 1),
        "K7": (22.0, {CF: 1, P: 1}, 0),
    }


def test_sequence_features(log):
    seqs, vocab = FT.lstm_sequences(log, k=5)
    v = {r["activity"]: r["act_id"] for r in vocab.collect()}
    assert v == {CF: 1, SF: 2, N: 3, AP: 4, P: 5, CC: 6, AL: 7}
    got = {r["case_id"]: r["act_ids"] for r in seqs.collect()}
    assert got == {"K4": [1, 2, 3, 4, 5], "K5": [1, 2, 3, 7, 4]}
    assert C.class_weight(C.ongoing_cases(log, k=5)).first()["pos_weight"] == 1.0
    assert [r["case_id"] for r in FT.leak_free_sequences(log, k=5).collect()] == ["K5"]


def test_padded_sequences(log):
    seqs, vocab = FT.padded_sequences(log, k=5)
    v = {r["activity"]: r["act_id"] for r in vocab.collect()}
    assert v == {CF: 1, P: 2, SF: 3, N: 4, AP: 5, CC: 6, AL: 7}
    got = {r["case_id"]: r["act_ids"] for r in seqs.collect()}
    assert len(got) == 7
    assert got["K1"] == [1, 2, 0, 0, 0] and got["K10"] == [1, 3, 2, 0, 0] and got["K6"] == [2, 0, 0, 0, 0]


def test_sorted_log_ordinals(log):
    rows = L.sort_log(log.repartition(5)).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in rows] == list(range(1, 28))
    assert [r["case_id"] for r in rows[:2]] == ["K1", "K1"]
    k7 = [r["activity"] for r in rows if r["case_id"] == "K7"]
    assert k7 == [CF, P]


def test_empty_and_null_rows(spark):
    raw = spark.createDataFrame(
        [(None, 1, "a", None, None), ("X", 2, None, None, None), ("X", 3, "END", None, "5"), ("X", 4, "a.b", None, "amount")],
        "case_id string, seq long, activity string, ts timestamp, amount string",
    )
    log = to_event_log(raw)
    assert log.count() == 2
    pos = L.event_positions(log).orderBy("event_position").collect()
    assert [r["activity"] for r in pos] == ["END", "a.b"]
    empty = log.where("false")
    assert L.bottlenecks(empty).count() == 0
    assert E.log_overview(empty).first()["n_events"] == 0
