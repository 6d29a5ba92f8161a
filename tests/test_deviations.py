"""Replay deviations against a token game that is played event by event."""

import datetime as dt
import os
from collections import Counter

import pytest

from tracelake.operators import deviations as D
from tracelake.sources.tables import read_fine_log, read_named


def play(log, places, transitions, arcs):
    """Rows of the report, from one pass over every case and net with tokens in a dictionary."""
    cases = {}
    for e in sorted(log, key=lambda e: (e.ts is None, e.ts or dt.datetime.max, e.seq)):
        cases.setdefault(e.case_id, []).append(e.activity)
    rows = set()
    for net in {p.net_id for p in places}:
        own = {t.activity: t.transition_id for t in transitions if t.net_id == net and t.activity is not None}
        takes = {a: {x.source for x in arcs if x.target == t} for a, t in own.items()}
        gives = {a: {x.target for x in arcs if x.source == t} for a, t in own.items()}
        n, late, late_cases, short = Counter(), Counter(), Counter(), 0
        for trace in cases.values():
            tokens = {p.place_id: p.initial_tokens for p in places if p.net_id == net}
            wrong = set()
            for a in trace:
                n[a] += 1
                if a not in own or any(tokens[p] < 1 for p in takes[a]):
                    late[a] += 1
                    wrong.add(a)
                if a in own:
                    for p in takes[a]:
                        tokens[p] = max(tokens[p], 1) - 1
                    for p in gives[a]:
                        tokens[p] += 1
            late_cases.update(wrong)
            short += any(tokens[p.place_id] < p.final_tokens for p in places if p.net_id == net)
        rows |= {(net, a, a in own, n[a], late[a], late_cases[a]) for a in {*own, *n}} | {(net, None, True, len(cases), short, short)}
    return rows


@pytest.mark.parametrize("folder, sizes", [("sf0.001", {}), ("odd", {}), ("sf0.001", {"hot_case_rows": 40, "segment_rows": 7})])
def test_equals_token_game(spark, data_root, folder, sizes):
    data_dir = os.path.join(data_root, folder)
    nets = [read_named(spark, data_dir, t) for t in ("net_places", "net_transitions", "net_arcs")]
    log = read_fine_log(spark, data_dir)
    got = D.replay_deviations(log, *nets, **sizes).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == play(log.collect(), *(n.collect() for n in nets))


def test_small_nets_exchange_each_event_once(spark, sf0001, capsys):
    """The events are dealt to their cases while they are narrow, not once more for the places that they touch."""
    nets = [read_named(spark, sf0001, t) for t in ("net_places", "net_transitions", "net_arcs")]
    D.replay_deviations(read_fine_log(spark, sf0001), *nets).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(case_id") == 1
    assert "Join" not in plan
