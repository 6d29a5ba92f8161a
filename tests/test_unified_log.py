"""The unified event log against plain Python over the events of each source."""

import re
from collections import Counter

from tracelake.plans import ingest, xes
from tracelake.sources import unified as U
from tracelake.sources.tables import fine_event_log, read_named


def spaced(text):
    return re.sub("[ \t\r\n]+", " ", text or "").strip(" ")


def test_spelling_and_rejection(spark):
    # Activities made up for the test: drifting case and spacing, a tie, and unusable rows.
    names = ["Send Fine", " send  fine", "send fine", "SEND\nFINE ", "Pay", "pay", "  ", None, "Ök", "ök", "ök"]
    rows = [("t", "c", i, a, None, None, None) for i, a in enumerate(names)] + [("t", c, 20, "Pay", None, None, None) for c in (None, " \t", "d")] + [("t", None, 30, "", None, None, None)]
    events = U.with_rejection(spark.createDataFrame(rows, "source string, case_id string, seq long, activity string, ts timestamp, amount double, resource string"))
    assert {(r.seq, r.reason) for r in events.where("reason IS NOT NULL").collect()} == {(6, "no activity"), (7, "no activity"), (20, "no case"), (30, "no case, no activity")}
    got = Counter(r.activity for r in U.one_spelling(events.where("reason IS NULL")).collect())
    assert got == {"send fine": 4, "Pay": 3, "ök": 3}


def test_all_sources_in_one_log(spark, sf0001, scratch):
    got = [tuple(r) for r in ingest.unified_event_log(spark, sf0001, scratch + "/u").collect()]
    table = read_named(spark, sf0001, "fine_events")
    amounts = {r.seq: r.amount for r in fine_event_log(table).collect()}
    landed = [("table", r.case_id, r.event_id, r.activity, r.event_time, amounts.get(r.event_id), r.resource) for r in table.distinct().collect()]
    for source, events in (("xes", xes.xes_ingest(spark, sf0001, scratch + "/x")), ("zip", xes.xes_zip_ingest(spark, sf0001))):
        landed += [(source, r.case_id, r.seq, r.activity, r.ts, r.amount, r.resource) for r in events.collect()]
    usable = [e for e in landed if spaced(e[1]) and spaced(e[3])]
    counts = Counter(spaced(e[3]) for e in usable)
    best = {}
    for name in sorted(counts, key=lambda s: (-counts[s], s.encode())):
        best.setdefault(name.lower(), name)
    want = [(*e[:3], best[spaced(e[3]).lower()], *e[4:]) for e in usable]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert spark.read.parquet(scratch + "/u/rejected").count() == len(landed) - len(usable)


def test_a_second_delivery_changes_nothing(spark, sf0001):
    table = read_named(spark, sf0001, "fine_events")
    once, twice = (sorted(map(repr, U.table_events(t).collect())) for t in (table, table.union(table)))
    assert once == twice
