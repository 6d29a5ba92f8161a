"""Token replay against a literal token game, and the hand-derived sequence-net cases."""

import datetime as dt
from fractions import Fraction

import pytest

from tracelake.operators import conformance as CF
from tracelake.sources.tables import read_fine_log, read_named


def play(trace, places, flows):
    """The token game step by step: add a token where one is lacking, consume, produce."""
    tokens = {p: init for p, (init, _fin) in places.items()}
    produced = sum(tokens.values())
    consumed = missing = unknown = 0
    for act in trace:
        if act not in flows:
            unknown += 1
            continue
        ins, outs = flows[act]
        for p in ins:
            if tokens[p] < 1:
                tokens[p] += 1
                missing += 1
            tokens[p] -= 1
            consumed += 1
        for p in outs:
            tokens[p] += 1
            produced += 1
    for p, (_init, fin) in places.items():
        if tokens[p] < fin:
            missing += fin - tokens[p]
            tokens[p] = fin
        tokens[p] -= fin
        consumed += fin
    remaining = sum(tokens.values())
    return produced, consumed, missing, remaining, unknown


def _net_dicts(places_rows, trans_rows, arc_rows, net):
    places = {r["place_id"]: (r["initial_tokens"], r["final_tokens"]) for r in places_rows if r["net_id"] == net}
    flows = {}
    for t in trans_rows:
        if t["net_id"] != net or t["activity"] is None:
            continue
        ins = [a["source"] for a in arc_rows if a["net_id"] == net and a["target"] == t["transition_id"]]
        outs = [a["target"] for a in arc_rows if a["net_id"] == net and a["source"] == t["transition_id"]]
        flows[t["activity"]] = (sorted(set(ins)), sorted(set(outs)))
    return places, flows


def test_replay_matches_token_game(spark, sf0001):
    log = read_fine_log(spark, sf0001)
    places = read_named(spark, sf0001, "net_places")
    trans = read_named(spark, sf0001, "net_transitions")
    arcs = read_named(spark, sf0001, "net_arcs")
    got = {(r["net_id"], r["case_id"]): r for r in CF.token_replay(log, places, trans, arcs).collect()}
    events = log.select("case_id", "activity", "ts", "seq").collect()
    by_case = {}
    for e in events:
        by_case.setdefault(e["case_id"], []).append(e)
    far = dt.datetime.max
    pr, tr, ar = places.collect(), trans.collect(), arcs.collect()
    nets = sorted({r["net_id"] for r in pr})
    assert len(got) == len(nets) * len(by_case)
    for net in nets:
        pl, fl = _net_dicts(pr, tr, ar, net)
        for case, evs in by_case.items():
            evs.sort(key=lambda e: (e["ts"] is None, e["ts"] or far, e["seq"]))
            want = play([e["activity"] for e in evs], pl, fl)
            r = got[(net, case)]
            assert (r["produced"], r["consumed"], r["missing"], r["remaining"], r["n_unknown"]) == want, (net, case)
            assert r["is_fit"] == (want[2] == 0 and want[3] == 0)


@pytest.fixture()
def sequence_net(spark):
    places = spark.createDataFrame(
        [("p0", "n", 1, 0), ("p1", "n", 0, 0), ("p2", "n", 0, 0), ("p3", "n", 0, 1)],
        "place_id string, net_id string, initial_tokens int, final_tokens int",
    )
    trans = spark.createDataFrame([("ta", "n", "a"), ("tb", "n", "b"), ("tc", "n", "c")],
                                  "transition_id string, net_id string, activity string")
    arcs = spark.createDataFrame(
        [("n", "p0", "ta"), ("n", "ta", "p1"), ("n", "p1", "tb"), ("n", "tb", "p2"), ("n", "p2", "tc"), ("n", "tc", "p3")],
        "net_id string, source string, target string",
    )
    return places, trans, arcs


def _log(spark, traces):
    rows = []
    seq = 0
    for case, acts in traces.items():
        for i, a in enumerate(acts):
            seq += 1
            rows.append((case, a, dt.datetime(2021, 1, 1) + dt.timedelta(days=i), seq, None))
    return spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq long, amount double")


def test_sequence_net_counts(spark, sequence_net):
    log = _log(spark, {"abc": "abc", "ac": "ac", "ab": "ab", "abbc": "abbc", "axbc": "axbc"})
    out = {r["case_id"]: r for r in CF.token_replay(log, *sequence_net).collect()}
    expect = {"abc": (4, 4, 0, 0), "ac": (3, 3, 1, 1), "ab": (3, 3, 1, 1), "abbc": (5, 5, 1, 1), "axbc": (4, 4, 0, 0)}
    for case, (p, c, m, r) in expect.items():
        row = out[case]
        assert (row["produced"], row["consumed"], row["missing"], row["remaining"]) == (p, c, m, r)
    assert out["axbc"]["n_unknown"] == 1
    assert out["ac"]["fitness"] == pytest.approx(2 / 3)
    assert out["abbc"]["fitness"] == pytest.approx(4 / 5)


def test_log_fitness_of_sequence_net(spark, sequence_net):
    log = _log(spark, {"abc": "abc", "ac": "ac", "ab": "ab", "abbc": "abbc"})
    row = CF.log_fitness(CF.token_replay(log, *sequence_net)).collect()[0]
    assert row["log_fitness"] == pytest.approx(float(Fraction(4, 5)))
    assert row["perc_fit_traces"] == pytest.approx(25.0)
    assert row["n_cases"] == 4


@pytest.mark.parametrize("hot_case_rows", [CF.DEFAULT_HOT_CASE_ROWS, 60])
def test_both_ways_of_replay_agree(spark, sf0001, monkeypatch, hot_case_rows):
    log = read_fine_log(spark, sf0001)
    nets = [read_named(spark, sf0001, f"net_{t}") for t in ("places", "transitions", "arcs")]
    together = sorted(CF.token_replay(log, *nets, hot_case_rows=hot_case_rows).collect())
    monkeypatch.setattr(CF, "MAX_PLACE_COLUMNS", 0)
    assert together == sorted(CF.token_replay(log, *nets, hot_case_rows=hot_case_rows).collect())


def test_events_move_once_however_many_places(spark, sequence_net):
    """The plan exchanges the events by case and nothing after that."""
    out = CF.token_replay(_log(spark, {"abc": "abc", "ac": "ac"}), *sequence_net)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(case_id") == 1
    assert plan.count("Sort [") == 1
