"""The process map of a small log made up for the test, and its laws on the fine log."""

import pytest
from pyspark.sql import functions as F

from tracelake.operators import process_map as PM
from tracelake.sources.tables import read_fine_log


def test_small_log(spark):
    traces = {"1": "abcd", "2": "acbd", "3": "abbd", "4": "a"}
    rows = [(c, a, None, i) for c, acts in traces.items() for i, a in enumerate(acts)]
    log = spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq long")
    got = {(r.activity, r.next_activity): (r.n, r.n_cases, r.dependency, r.backbone) for r in PM.process_map(log).collect()}
    assert got == {
        (None, "a"): (4, 4, None, None), ("d", None): (3, 3, None, None), ("a", None): (1, 1, None, None),
        ("a", "b"): (2, 2, pytest.approx(2 / 3), True), ("a", "c"): (1, 1, 0.5, True), ("b", "c"): (1, 1, 0.0, False),
        ("c", "b"): (1, 1, 0.0, False), ("b", "b"): (1, 1, 0.5, False), ("b", "d"): (2, 2, pytest.approx(2 / 3), True), ("c", "d"): (1, 1, 0.5, True),
    }


def test_starts_and_ends_sum_to_cases_and_hot_cases_change_nothing(spark, sf0001):
    log = read_fine_log(spark, sf0001)
    plain = PM.process_map(log).collect()
    n_cases = log.select("case_id").distinct().count()
    assert sum(r.n for r in plain if r.activity is None) == sum(r.n for r in plain if r.next_activity is None) == n_cases
    assert set(PM.process_map(log, hot_case_rows=50).collect()) == set(plain)
    assert PM.process_map(log.where(F.lit(False))).count() == 0
