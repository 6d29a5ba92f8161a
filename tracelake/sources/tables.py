"""Reading raw tables and mapping them onto the standard event log.

The standard event log has the columns ``case_id string, activity string, ts timestamp,
seq bigint, amount double`` and, when known, ``resource string``. ``seq`` is the recorded
(file) order and breaks ties between equal timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions import coerce_numeric, is_number_text, strip_space

LOG_COLUMNS = ["case_id", "activity", "ts", "seq", "amount"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a stored Parquet table."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Stores a table as Parquet (replacing an earlier version) and returns it read back.

    Reading the stored copy back cuts the lineage, so later steps start from stored data.
    """
    df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name))


def fingerprint(df: DataFrame) -> str:
    """The row count and a sum of row hashes: the same for the same rows in any order, else almost surely another."""
    total = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{total[0]}:{total[1]}"


def to_event_log(
    df: DataFrame,
    case: str = "case_id",
    activity: str = "activity",
    ts: str = "ts",
    seq: str = "seq",
    amount: str | None = "amount",
    resource: str | None = None,
) -> DataFrame:
    """Maps any table with a case, an activity, a time and an order column onto the event log.

    Rows without a case or an activity are dropped, exact copies are kept, and the
    amount is parsed leniently (bad text becomes null).
    """
    cols = [
        F.col(case).cast("string").alias("case_id"),
        F.col(activity).cast("string").alias("activity"),
        F.col(ts).cast("timestamp").alias("ts"),
        F.col(seq).cast("bigint").alias("seq"),
        (coerce_numeric(F.col(amount)) if amount else F.lit(None).cast("double")).alias("amount"),
    ]
    if resource:
        cols.append(F.col(resource).cast("string").alias("resource"))
    return df.where(F.col(case).isNotNull() & F.col(activity).isNotNull()).select(*cols)


def fine_event_log(fine_events: DataFrame, with_resource: bool = False) -> DataFrame:
    """The road-fine event table as a standard event log."""
    return to_event_log(
        fine_events,
        case="case_id",
        activity="activity",
        ts="event_time",
        seq="event_id",
        amount="amount",
        resource="resource" if with_resource else None,
    )


def read_fine_log(spark: SparkSession, data_dir: str, with_resource: bool = False) -> DataFrame:
    return fine_event_log(read_named(spark, data_dir, "fine_events"), with_resource)


def user_day_log(events: DataFrame) -> DataFrame:
    """Maps a click-stream table (user_id, event_type, ts, event_id, value) onto the event log.

    A case is one user on one calendar day (``<user_id>_<yyyy-MM-dd>``); the stored
    wall-clock time is read as UTC, independent of the session time zone.
    """
    raw = F.col("ts")
    utc_ts = F.make_timestamp(
        F.year(raw), F.month(raw), F.dayofmonth(raw), F.hour(raw), F.minute(raw),
        F.extract(F.lit("SECOND"), raw), F.lit("UTC"),
    )
    return events.where(
        F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & raw.isNotNull()
    ).select(
        F.concat(F.col("user_id").cast("string"), F.lit("_"), F.date_format(raw, "yyyy-MM-dd")).alias("case_id"),
        F.col("event_type").cast("string").alias("activity"),
        utc_ts.alias("ts"),
        F.col("event_id").cast("bigint").alias("seq"),
        F.col("value").cast("double").alias("amount"),
    )


def read_user_day_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_day_log(read_named(spark, data_dir, "events"))


# Checks run against the raw fine table before any later stage reads it, in report order.
VALIDATION_CHECKS = [
    "total_rows",
    "null_case",
    "null_activity",
    "null_timestamp",
    "bad_amount",
    "repeated_rows",
    "untrimmed_activity",
]


def _row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of the whole row; hashes skip nulls, so each value follows a mark that says whether it is one."""
    return F.xxhash64(F.lit(seed), *[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))])


def validate_fine_events(fine_events: DataFrame) -> DataFrame:
    """Counts the raw rows that break each basic rule of an event log; one row per check.

    All counts come from one scan with one global aggregate; repeated rows are counted
    as rows minus distinct rows. Rows are told apart by 128 bits of hashes, so that only those are
    exchanged, not the rows; different ones agree with negligible chance.
    """
    amt = F.col("amount")
    act = F.col("activity")
    hashed = fine_events.withColumns({f"_hash{i}": _row_hash(fine_events, i) for i in (1, 2)})
    counts = hashed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("case_id").isNull()).alias("null_case"),
        F.count_if(act.isNull()).alias("null_activity"),
        F.count_if(F.col("event_time").isNull()).alias("null_timestamp"),
        F.count_if(amt.isNotNull() & ~F.coalesce(is_number_text(amt), F.lit(False))).alias("bad_amount"),
        F.count_if(act.isNotNull() & (act != strip_space(act))).alias("untrimmed_activity"),
        F.count_distinct("_hash1", "_hash2").alias("distinct_rows"),
    )
    wide = counts.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))
    stack = ", ".join(f"'{c}', {c}" for c in VALIDATION_CHECKS)
    return wide.selectExpr(f"stack({len(VALIDATION_CHECKS)}, {stack}) as (check, n_rows)").select(
        F.col("check").cast("string"), F.col("n_rows").cast("bigint")
    )
