"""Event logs as CSV under the standard column names, so that other process-mining tools can open them.

Each export goes to a folder of its own and is then entered in a small index; readers take the newest entry. An export
thus replaces the one before it for every reader, while one that still reads the older files is left in peace, and
a run that dies half-way leaves no trace in the index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = {"case_id": "case:concept:name", "activity": "concept:name", "ts": "time:timestamp", "amount": "amount", "resource": "org:resource"}
_SCHEMA = "`case:concept:name` string, `concept:name` string, `time:timestamp` timestamp, amount double, `org:resource` string"

# Quotes are doubled, backslashes are plain text, and white space and line breaks inside a text stay as they are.
_FORMAT = {
    "header": True, "lineSep": "\n", "escape": '"', "charToEscapeQuoteEscaping": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
}
# Null is an empty field and empty text a pair of quotes. The reader tells them apart only if null has a name that no text has.
_NOT_A_TEXT = "\uffff"
ROWS_PER_FILE = 1_000_000  # a file with line breaks inside texts is read by one task


def export_csv(log: DataFrame, folder: str) -> None:
    """Writes ``case_id, activity, ts, amount, resource`` as the newest export of the folder."""
    spark = log.sparkSession
    name = uuid.uuid4().hex
    named = log.select(*(F.col(c).alias(title) for c, title in COLUMNS.items()))
    named.write.options(maxRecordsPerFile=ROWS_PER_FILE, **_FORMAT).csv(f"{folder}/exports/{name}")
    spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("written_at")).write.mode("append").parquet(f"{folder}/index")


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the newest export, exactly as they were written."""
    newest = spark.read.parquet(f"{folder}/index").agg(F.max_by("name", "written_at")).first()[0]
    read = spark.read.schema(_SCHEMA).options(multiLine=True, mode="FAILFAST", nullValue=_NOT_A_TEXT, **_FORMAT).csv(f"{folder}/exports/{newest}")
    return read.select(*(F.col(f"`{title}`").alias(c) for c, title in COLUMNS.items()))
