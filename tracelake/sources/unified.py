"""One clean event log from several sources: unusable events set aside, and one spelling for every activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions import coerce_numeric

EVENT_COLUMNS = ["source", "case_id", "seq", "activity", "ts", "amount", "resource"]


def single_spaced(text: Column) -> Column:
    """The text without white space around it and with one space for each run of it inside."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def table_events(fine_events: DataFrame) -> DataFrame:
    """Rows of the fine event table in the common columns; rows that were delivered twice count once."""
    return fine_events.distinct().select(
        F.lit("table").alias("source"), "case_id", F.col("event_id").alias("seq"), "activity", F.col("event_time").alias("ts"),
        coerce_numeric("amount").alias("amount"), "resource",
    )


def file_events(events: DataFrame, source: str) -> DataFrame:
    """Events read from log files in the common columns."""
    return events.select(F.lit(source).alias("source"), "case_id", F.col("seq").cast("long").alias("seq"), "activity", "ts", "amount", "resource")


def with_rejection(events: DataFrame) -> DataFrame:
    """Adds ``reason``: why an event is unusable, or null if it has both a case and an activity."""
    blank = lambda c: F.coalesce(single_spaced(F.col(c)), F.lit("")) == ""
    missing = F.array_compact(F.array(*(F.when(blank(c), f"no {name}") for c, name in (("case_id", "case"), ("activity", "activity")))))
    return events.withColumn("reason", F.when(F.size(missing) > 0, F.array_join(missing, ", ")))


def common_spellings(accepted: DataFrame) -> DataFrame:
    """For every activity, in lower case, the single-spaced spelling that most events have; the first in binary order if several do."""
    spelled = single_spaced(F.col("activity"))
    counts = accepted.groupBy(spelled.alias("spelling")).agg(F.count("*").alias("n"))
    return counts.groupBy(F.lower("spelling").alias("key")).agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("spelling"))


def one_spelling(accepted: DataFrame) -> DataFrame:
    """Writes every activity in its commonest spelling.

    The spellings are joined as a plain table: once built, a small one is broadcast, and beside a large one a
    very common activity is split.
    """
    keyed = accepted.withColumn("key", F.lower(single_spaced(F.col("activity"))))
    return keyed.join(common_spellings(accepted), "key").withColumn("activity", F.col("spelling")).select(EVENT_COLUMNS)
