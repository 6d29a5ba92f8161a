"""Case throughput times: the per-case spans and the per-outcome summary."""

import datetime as dt

import numpy as np

from tracelake.operators import cases as C
from tracelake.plans import fines


def _log(spark):
    t = dt.datetime(2020, 1, 1)
    day = dt.timedelta(days=1)
    rows = [
        # paid after ten days, with an exact copy of the first event
        ("A", "Create Fine", t, 1), ("A", "Create Fine", t, 1), ("A", "Payment", t + 10 * day, 2),
        # sent to collection after a year and a half day
        ("B", "Create Fine", t, 3), ("B", "Send for Credit Collection", t + dt.timedelta(days=365.5), 4),
        # open, one event: zero days
        ("C", "Create Fine", t, 5),
        # open, one event without a time, one with: span over the timed one only
        ("D", "Create Fine", None, 6), ("D", "Add penalty", t + 3 * day, 7),
        # no timed event at all
        ("E", "Create Fine", None, 8),
    ]
    return spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq bigint")


def test_spans_per_case(spark):
    log = _log(spark)
    got = {r.case_id: (r.label, r.n_events, r.duration_days) for r in C.case_durations(log).collect()}
    assert got == {
        "A": (0, 3, 10.0),
        "B": (1, 2, 365.5),
        "C": (-1, 1, 0.0),
        "D": (-1, 2, 0.0),
        "E": (-1, 1, None),
    }


def test_summary_against_exact_percentiles(spark, sf001):
    durations = fines.case_durations(spark, sf001)
    pdf = durations.toPandas()
    summary = {r.label: r for r in C.case_duration_summary(durations).collect()}
    assert set(summary) == set(pdf["label"].unique())
    for label, grp in pdf.groupby("label"):
        s = summary[label]
        timed = np.sort(grp["duration_days"].dropna().to_numpy())
        assert s.n_cases == len(grp) and s.n_timed == len(timed)
        assert abs(s.avg_days - timed.mean()) < 1e-9 and s.max_days == timed.max()
        # the sketch value must sit within n / accuracy ranks of the exact percentile
        slack = max(1, len(timed) // 10_000 + 1)
        for p, v in [(0.5, s.p50_days), (0.9, s.p90_days)]:
            rank = int(np.ceil(p * len(timed))) - 1
            lo, hi = timed[max(0, rank - slack)], timed[min(len(timed) - 1, rank + slack)]
            assert lo <= v <= hi
