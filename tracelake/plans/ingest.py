"""Jobs that bring everything that has landed into one event log, and hand the log on to other tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracelake.session import output_dir
from tracelake.sources import csv_log
from tracelake.sources import unified as U
from tracelake.sources import xes as X
from tracelake.sources.tables import read_fine_log, read_named


def unified_event_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The fine event table and all log files as one event log, stored under ``events`` in a new folder.

    Events without a case or an activity are stored beside it under ``rejected``, with their source and the reason.
    """
    out = out_path or output_dir(spark, f"unified_event_log/{uuid.uuid4().hex}")
    files = read_named(spark, data_dir, "log_files")
    sources = [U.table_events(read_named(spark, data_dir, "fine_events"))]
    sources += [U.file_events(X.log_events(files, kind), kind) for kind in ("xes", "zip")]
    landed = U.with_rejection(sources[0].unionByName(sources[1]).unionByName(sources[2]))
    landed.write.parquet(f"{out}/landed")
    landed = spark.read.schema(landed.schema).parquet(f"{out}/landed")
    landed.where("reason IS NOT NULL").write.parquet(f"{out}/rejected")
    U.one_spelling(landed.where("reason IS NULL")).write.parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def export_event_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the fine log as CSV, replacing the earlier export, and returns the rows read back from the files."""
    folder = folder or output_dir(spark, "event_log_csv")
    csv_log.export_csv(read_fine_log(spark, data_dir, with_resource=True), folder)
    return csv_log.read_exported_csv(spark, folder)
