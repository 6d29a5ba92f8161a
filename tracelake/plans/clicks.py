"""Jobs over a click-stream table (``events``) read as a process log: one case per user and day.

A purchase closes a case as paid (label 0) and an error as collected (label 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import cases as C
from tracelake.operators import log as L
from tracelake.sources.tables import read_user_day_log

# Outcome rules for click-stream cases, in priority order.
CLICK_RULES: list[tuple[str, int]] = [("purchase", 0), ("error", 1)]


def events_user_day_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_user_day_log(spark, data_dir)


def events_case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_user_day_log(spark, data_dir)
    return C.label_cases(log, CLICK_RULES, with_length=True).withColumnRenamed("total_length", "n_events")


def events_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship bottleneck report on click-stream cases."""
    return L.bottlenecks(read_user_day_log(spark, data_dir), k=10)
