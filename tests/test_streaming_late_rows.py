"""Streamed transition sums with late, repeated and untimed rows equal the batch result."""

import datetime as dt

import pytest

from tracelake.operators import log as L
from tracelake.sources.tables import fine_event_log
from tracelake.streaming import fines as ST

SCHEMA = "event_id bigint, case_id string, activity string, event_time timestamp, amount string"


def _t(day, month=1):
    return dt.datetime(2021, month, day)


# Made-up fine events, one list per arriving file.
BATCHES = [
    [(1, "A", "Create Fine", _t(1), "35"), (3, "A", "Payment", _t(9), None), (10, "B", "Create Fine", _t(2), None)],
    # A late row lands between A's two stored events; B grows in order.
    [(2, "A", "Send Fine", _t(4), None), (11, "B", "Send Fine", _t(5), None)],
    # A copy of a stored row, a row without a time and a new case.
    [(11, "B", "Send Fine", _t(5), None), (12, "B", "Appeal", None, None), (20, "C", "Create Fine", _t(3), None)],
    # A row earlier than everything stored for B, and C in order.
    [(9, "B", "Insert Fine Notification", _t(1), None), (21, "C", "Payment", _t(6), None)],
    # A goes on months later, and then gets a row in between and one before all others.
    [(30, "A", "Appeal", _t(3, 8), None), (31, "A", "Close", _t(4, 8), None), (32, "C", "Close", None, None)],
    [(33, "A", "Remind", _t(20, 4), None), (34, "A", "Stop", dt.datetime(2020, 5, 1), None), (35, "C", "Remind", _t(1, 3), None)],
]


@pytest.mark.parametrize("every", [16, 2])
def test_late_rows_replace_pairs(spark, scratch, monkeypatch, every):
    monkeypatch.setattr(ST, "COMPACT_EVERY", every)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/part={i}")
    schema = spark.read.parquet(f"{landing}/part=0").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
    ST.start_transition_times(stream, out, ckpt).awaitTermination()
    got = {(r["activity"], r["next_activity"]): (r["n"], r["avg_days"]) for r in ST.current_transition_times(spark, out).collect()}

    everything = spark.createDataFrame([r for rows in BATCHES for r in rows], SCHEMA)
    want = {
        (r["activity"], r["next_activity"]): (r["n"], r["avg_days"])
        for r in L.transition_times(fine_event_log(everything)).collect()
    }
    assert set(got) == set(want)
    for key, (n, days) in want.items():
        assert got[key][0] == n
        if days is None:
            assert got[key][1] is None
        else:
            assert got[key][1] == pytest.approx(days, rel=1e-12)


def test_a_late_row_reads_only_its_span(spark, scratch, monkeypatch):
    # Made-up history of one case over years; its late row lands in one month.
    days = [dt.datetime(2015, 1, 1) + dt.timedelta(days=i) for i in range(0, 1500, 3)]
    files = [[(i, "A", f"s{i % 5}", d, None) for i, d in enumerate(days)], [(900, "A", "late", dt.datetime(2016, 6, 2), None)]]
    seen = []
    sums = ST._raw_pair_sums
    monkeypatch.setattr(ST, "_raw_pair_sums", lambda log: seen.append(log.count()) or sums(log))
    landing = f"{scratch}/landing"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/part={i}")
    schema = spark.read.parquet(f"{landing}/part=0").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
    ST.start_transition_times(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert seen[0] == 500 and max(seen[1:]) <= 11
    got = {(r.activity, r.next_activity): r.n for r in ST.current_transition_times(spark, f"{scratch}/out").collect()}
    everything = spark.createDataFrame([r for rows in files for r in rows], SCHEMA)
    assert got == {(r.activity, r.next_activity): r.n for r in L.transition_times(fine_event_log(everything)).collect()}


def test_a_batch_reads_the_stored_state_once(spark, scratch, monkeypatch):
    """The state of the cases at hand and the changed parts are fixed before the steps that share them."""
    pins = []
    monkeypatch.setattr(ST, "pinned", lambda df, pin=ST.pinned: pins.append(set(df.columns)) or pin(df))
    landing = f"{scratch}/landing"
    for i, rows in enumerate(BATCHES[:2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/part={i}")
    schema = spark.read.parquet(f"{landing}/part=0").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
    ST.start_transition_times(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    # Per batch the state and the parts; the second has a late row, so it also reads back that row's events.
    assert len(pins) == 5 and sum("_late" in p for p in pins) == 2
