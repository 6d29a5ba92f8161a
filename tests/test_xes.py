"""XES ingestion: plain, gzipped and zipped logs, offsets, escapes, a byte-order mark,
duplicate stems, truncated archives and non-log files."""

import datetime as dt
import gzip
import io
import re
import zipfile

import pandas as pd
import pytest

from tracelake.sources import xes as X

LOG = """<?xml version="1.0" encoding="UTF-8"?>
<log xes.version="1.0" xmlns="http://www.xes-standard.org/">
  <global scope="trace"><string key="concept:name" value="x"/></global>
  <trace>
    <string key="concept:name" value="K0"/>
    <string key="kind" value="a &amp; b"/>
    <event>
      <string key="concept:name" value="Create Fine"/>
      <date key="time:timestamp" value="2020-03-28T00:00:00.000+01:00"/>
      <float key="amount" value="35.0"/>
      <string key="org:resource" value="007"/>
    </event>
    <event>
      <string key="concept:name" value="Payment"/>
      <date key="time:timestamp" value="2020-03-30T00:00:00.000+02:00"/>
      <string key="amount" value="41d"/>
    </event>
    <event>
      <string key="concept:name" value="Zahlung ü"/>
    </event>
  </trace>
  <trace>
    <string key="concept:name" value="K9"/>
  </trace>
</log>
"""

EMPTY = """<?xml version="1.0" encoding="UTF-8"?><log xes.version="1.0"></log>"""


def files(spark, entries):
    rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in entries]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


@pytest.fixture(scope="module")
def landing(spark):
    plain = LOG.encode("utf-8")
    gz = gzip.compress(plain)
    # A gzip cut in half, as a truncated upload would be.
    truncated = gzip.compress(plain)[: len(gz) // 2]
    return files(
        spark,
        [
            ("a/plain.xes", b"\xef\xbb\xbf" + plain),
            ("a/both.xes", plain),
            ("a/both.xes.gz", gz),
            ("a/cut.xes.gz", truncated),
            ("a/empty.xes", EMPTY.encode()),
            ("a/notes.txt", b"export finished"),
            ("a/pack.zip", zipped([("one.xes", LOG), ("readme.txt", "hi")])),
        ],
    )


def test_events_and_attributes(landing):
    events, bad = X.read_xes(landing)
    rows = events.where("source_path = 'a/plain.xes'").orderBy("seq").collect()
    assert [r["activity"] for r in rows] == ["Create Fine", "Payment", "Zahlung ü"]
    assert [r["seq"] for r in rows] == [0, 1, 2]
    assert rows[0]["ts"] == dt.datetime(2020, 3, 27, 23, 0)
    assert rows[1]["ts"] == dt.datetime(2020, 3, 29, 22, 0)
    assert rows[2]["ts"] is None
    assert rows[0]["amount"] == 35.0 and rows[1]["amount"] is None
    assert rows[0]["resource"] == "007" and rows[1]["resource"] is None
    assert {r["path"] for r in bad.collect()} == {"a/cut.xes.gz"}


def test_gz_preferred_over_plain_twin(landing):
    events, _bad = X.read_xes(landing)
    paths = {r[0] for r in events.select("source_path").distinct().collect()}
    assert paths == {"a/plain.xes", "a/both.xes.gz"}


def test_trace_rows(landing):
    traces = X.trace_rows(X.parse_traces(X.split_files(X.xes_files(landing))))
    rows = {r["case_id"]: r for r in traces.where("source_path = 'a/plain.xes'").collect()}
    assert rows["K0"]["case_attrs"] == {"kind": "a & b"}
    assert len(rows["K0"]["events"]) == 3 and rows["K9"]["events"] == []
    assert rows["K0"]["events"][0]["attrs"] == {"amount": "35.0", "org:resource": "007"}


def test_zip_members(landing):
    events, _bad = X.read_xes_zip(landing)
    rows = events.collect()
    assert {r["member"] for r in rows} == {"one.xes"}
    assert len(rows) == 3


def locked(archive):
    """Marks the first member of an archive as encrypted, as if it had been packed with a password."""
    raw = bytearray(archive)
    for header, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        raw[raw.index(header) + flags] |= 1
    return bytes(raw)


def test_encodings_prefixes_and_comments(spark):
    # Logs made up for the test: the same events in other encodings and with other markup.
    latin = LOG.replace("UTF-8", "ISO-8859-1").encode("latin-1")
    windows = LOG.replace("UTF-8", "windows-1252").replace("ü", "€").encode("cp1252")
    wide = LOG.replace("UTF-8", "UTF-16").encode("utf-16")
    prefixed = re.sub(r"<(/?)(\w)", r"<\1x:\2", LOG.replace("xmlns=", "xmlns:x=")).replace('value="K0"', 'value="K0" x:note="1"')
    hidden = LOG.replace("<trace>", '<!-- <trace><event><string key="concept:name" value="no"/></event></trace> --><trace>')
    names = {"latin": latin, "windows": windows, "wide": wide, "prefixed": prefixed.encode(), "hidden": hidden.encode()}
    events, bad = X.read_xes(files(spark, [(f"{n}.xes", c) for n, c in names.items()]))
    assert bad.count() == 0
    got = {}
    for r in events.collect():
        got.setdefault(r.source_path, []).append((r.case_id, r.seq, r.activity, r.amount))
    for name in names:
        last = "Zahlung €" if name == "windows" else "Zahlung ü"
        assert sorted(got[f"{name}.xes"]) == [("K0", 0, "Create Fine", 35.0), ("K0", 1, "Payment", None), ("K0", 2, last, None)]


def test_a_bad_member_costs_only_itself(spark):
    # Archives made up for the test: an encrypted, a broken and a good member.
    archive = locked(zipped([("secret.xes", LOG), ("cut.xes", LOG[:-9]), ("good.xes", LOG)]))
    events, bad = X.read_xes_zip(files(spark, [("pack.zip", archive), ("torn.zip", archive[:50])]))
    assert {(r.source_path, r.member) for r in events.collect()} == {("pack.zip", "good.xes")} and events.count() == 3
    assert {(r.path, r.member) for r in bad.collect()} == {("pack.zip", "secret.xes"), ("pack.zip", "cut.xes"), ("torn.zip", None)}


def test_many_files_pass_in_small_chunks(monkeypatch):
    monkeypatch.setattr(X, "CHUNK_CHARS", 2000)
    batch = pd.DataFrame({"path": [f"{i}.xes" for i in range(40)], "content": [LOG.encode()] * 40})
    chunks = list(X._split_partition(iter([batch, batch])))
    assert sum(map(len, chunks)) == 160 and max(map(len, chunks)) <= 8


def test_fails_without_logs(spark):
    with pytest.raises(FileNotFoundError):
        X.read_xes(files(spark, [("a/notes.txt", b"x")]))


def test_large_plain_log_read_in_splits(spark, scratch):
    # Made-up traces, repeated so the file spans many small splits.
    body = "".join(
        f'<trace><string key="concept:name" value="C{i}"/>'
        f'<event><string key="concept:name" value="Create Fine"/><date key="time:timestamp" value="2020-01-0{1 + i % 9}T00:00:00.000+00:00"/></event>'
        f'<event><string key="concept:name" value="Pay &amp; close"/><float key="amount" value="{i}.5"/></event>'
        "</trace>\n"
        for i in range(400)
    )
    text = LOG.replace("</log>", body + "<trace/>\n</log>")
    path = f"{scratch}/big.xes"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        records = spark.read.option("lineSep", "</trace>").text(path)
        assert records.rdd.getNumPartitions() > 5
        got = X.read_large_xes(spark, path).drop("source_path").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = X.read_xes(files(spark, [("big.xes", text.encode("utf-8"))]))[0].drop("source_path").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    assert len(got) == 3 + 800


def test_read_folder(spark, scratch):
    import os

    os.makedirs(f"{scratch}/logs/sub")
    with open(f"{scratch}/logs/sub/a.xes", "w", encoding="utf-8") as fh:
        fh.write(LOG)
    with open(f"{scratch}/logs/notes.txt", "w", encoding="utf-8") as fh:
        fh.write("not a log")
    events, bad = X.read_xes_dir(spark, f"{scratch}/logs")
    assert events.count() == 3 and bad.count() == 0
    os.makedirs(f"{scratch}/nologs")
    with open(f"{scratch}/nologs/notes.txt", "w", encoding="utf-8") as fh:
        fh.write("not a log")
    with pytest.raises(FileNotFoundError):
        X.read_xes_dir(spark, f"{scratch}/nologs")
