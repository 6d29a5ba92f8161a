"""Exported event logs come back exactly as they were written."""

import datetime as dt
import random

from tracelake.plans import fines, ingest
from tracelake.sources import csv_log


def test_odd_texts_times_and_numbers_survive(spark, scratch):
    # Texts made up for the test from characters with a meaning in CSV or outside ASCII.
    rng = random.Random(4)
    parts = ["a", " ", '"', "\\", ",", "\n", "\r", "\t", "é", "😀", "\x00", "null", "#", "'", "\u2028", "\ufeff"]
    texts = [None, "", " a ", '""', "\\", '\\"', "\r\n", "NaN", *("".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(600))]
    numbers = [None, 0.1, 1e300, -0.0, 35.0, 1 / 3, 5e-324]
    times = [None, *(dt.datetime(2020, 3, 29, rng.randint(0, 23), 30, 1, rng.randint(0, 999_999)) for _ in range(50))]
    rows = [(t, rng.choice(texts), rng.choice(times), rng.choice(numbers), rng.choice(texts)) for t in texts]
    log = spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, amount double, resource string").repartition(3)
    csv_log.export_csv(log, scratch + "/out")
    got = csv_log.read_exported_csv(spark, scratch + "/out")
    assert got.columns == log.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, log.collect()))


def test_a_new_export_replaces_the_earlier_one(spark, sf0001, odd_dir, scratch):
    for data_dir in (odd_dir, sf0001):
        got = ingest.export_event_log(spark, data_dir, scratch + "/log")
        want = fines.standardize_event_log(spark, data_dir).select(got.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    header = spark.read.text(scratch + "/log/exports/*").where("value LIKE 'case:%'").distinct().collect()
    assert [r.value for r in header] == ["case:concept:name,concept:name,time:timestamp,amount,org:resource"]
