"""Jobs over the office's work records: each reads ``<data_dir>/task_events.parquet``, one row per start or completion of a task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import work_times as W
from tracelake.sources.tables import read_named


def waiting_and_working_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long fines lie before each activity is taken up, and how long it then takes."""
    return W.waiting_and_working_times(read_named(spark, data_dir, "task_events"))
