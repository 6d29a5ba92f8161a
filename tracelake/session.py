"""Session-level helpers: shipping the package to workers and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_KEY = "tracelake.shipped"


def ship_package(spark: SparkSession) -> None:
    """Makes the package importable in Python workers, once per session.

    Operators that run Python inside tasks (XES splitting, model training, tree
    attributions, replay) call this first, so they also work when the workers were
    started without the package on their path.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tracelake-pyfiles-")
    zip_path = os.path.join(out_dir, "tracelake.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    spark.sparkContext.addPyFile(zip_path)
    spark.conf.set(_SHIPPED_KEY, "true")


_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "2m") -> None:
    """Hands Python workers rows in batches of this size at most, whatever their number; a limit that the session has stays.

    By default a batch is ten thousand rows, which is far too many when each holds a file.
    """
    spark.conf.set(_BATCH_BYTES_KEY, spark.conf.get(_BATCH_BYTES_KEY, size))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Returns the session's checkpoint folder, setting ``fallback`` only when none is set."""
    d = checkpoint_dir(spark)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


OUTPUT_DIR_KEY = "tracelake.output.dir"


def output_dir(spark: SparkSession, name: str) -> str:
    """Where a job stores its tables: ``tracelake.output.dir`` if set, else under the checkpoint folder.

    Spark gives every session a checkpoint folder of its own inside the one it was told to use. Tables go beside it, so
    that a later session with the same settings finds them.

    Only a single-machine session (``local`` master) with neither setting falls back to a
    fresh local scratch folder; on a cluster, where executors could not see such a folder,
    a missing setting is an error.
    """
    base = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not base:
        ck = spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname((checkpoint_dir(spark) or "").rstrip("/"))
        if ck:
            base = f"{ck.rstrip('/')}/tracelake-output"
        elif spark.sparkContext.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="tracelake-output-")
        else:
            raise ValueError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder every executor can reach")
    return f"{base.rstrip('/')}/{name}"


def pinned(df):
    """Fixes the rows of a DataFrame, so that every later branch and retried task reads the same ones.

    The rows are checkpointed to the shared ``spark.checkpoint.dir``, or else stored as a table
    in the job output folder. A join with them is planned as with any table, so adaptive execution can
    split a case that holds a large share of the other side.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    path = output_dir(spark, f"pinned-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df):
    """Computes a DataFrame once for several later reads.

    With a shared ``spark.checkpoint.dir`` the rows are checkpointed there (lineage cut,
    survives executor loss); otherwise they are persisted and recomputed from lineage if lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()
