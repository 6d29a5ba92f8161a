"""Jobs that ingest XES logs from a landing-folder listing (``log_files``: path, time, length, content)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tracelake.session import output_dir
from tracelake.sources import xes as X
from tracelake.sources.tables import read_named

log = logging.getLogger(__name__)


def xes_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Reads every plain or gzipped XES log into one row per event and stores the flat table.

    Unreadable files are listed (logged and stored beside the events) and contribute no rows.
    """
    files = read_named(spark, data_dir, "log_files")
    events, bad = X.read_xes(files)
    out = out_path or output_dir(spark, "xes_events")
    bad.write.mode("overwrite").parquet(f"{out}/unreadable_files")
    for r in spark.read.parquet(f"{out}/unreadable_files").collect():
        log.warning("unreadable log file %s: %s", r["path"], r["error"])
    events.write.mode("overwrite").parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def xes_zip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of every XES member of every ZIP archive in the landing folder."""
    events, _bad = X.read_xes_zip(read_named(spark, data_dir, "log_files"))
    return events


def xes_trace_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trace with its attributes and its ordered events."""
    files = X.xes_files(read_named(spark, data_dir, "log_files"), "xes")
    return X.trace_rows(X.parse_traces(X.split_files(files)))
