"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "fine_events", "events", "case_scores", "scenarios", "net_places", "net_transitions", "net_arcs", "log_files", "task_events",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def norm_rows(rows, places: int = 6):
    out = [tuple(norm_value(x, places) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, places: int = 6):
    return norm_rows(df.collect(), places)


def duck_rows(con, sql: str, places: int = 6):
    return norm_rows(con.execute(sql).fetchall(), places)


def assert_same(spark_df, con, sql: str, places: int = 6):
    got = spark_rows(spark_df, places)
    want = duck_rows(con, sql, places)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
