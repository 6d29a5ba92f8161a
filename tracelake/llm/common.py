"""Helpers shared by the corpus operators: reading tables, storing intermediate tables, caches."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracelake.session import output_dir, ship_package

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def prepare_workers(spark: SparkSession) -> None:
    """Makes the package importable in Python workers, and hands them texts in batches of 2 MB at most.

    What a task makes of a batch can take many times its size. A limit that the session already has stays.
    """
    ship_package(spark)
    spark.conf.set(BATCH_BYTES, spark.conf.get(BATCH_BYTES, "2m"))


def new_folder(spark: SparkSession, label: str) -> str:
    """A new folder for stored tables, which all executors can reach."""
    return output_dir(spark, f"corpus/{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes a table to the shared folder and returns it as read back.

    This cuts the lineage at a place that outlives any executor, and lets Spark plan what
    follows with the table's real size: it can broadcast it, or split its skewed partitions.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_bytes(path: str | None, file_name: str) -> bytes:
    """The bytes of a vocabulary file, read on the driver so that executors need no copy of it.

    ``path`` may name the file or its folder; without one, the folder is ``TOKENIZER_DIR``.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, file_name)
    with open(path, "rb") as f:
        return f.read()


class Memo(dict):
    """A dictionary that computes missing values, and starts afresh when it grows beyond ``limit``.

    With ``keep`` the values of the former round stay within reach, so that what is used often is not computed again. Keys longer
    than ``longest`` are computed each time, so the memory it takes is bounded.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64, keep: bool = False):
        super().__init__()
        self.compute, self.limit, self.longest, self.keep, self.former = compute, limit, longest, keep, {}

    def __missing__(self, key):
        value = self.former[key] if key in self.former else self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.former = dict(self) if self.keep else {}
                self.clear()
            self[key] = value
        return value
