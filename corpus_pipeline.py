"""Cleans a corpus stage by stage: each stage reads what the one before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import decontamination, near_duplicates, pieces, quality, substrings
from tracelake.llm.common import stored, table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keyed(docs: DataFrame) -> DataFrame:
    """Documents read from files, with the place of each row there as ``_row``: it tells apart rows that repeat or lack a ``doc_id``."""
    return docs.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose ``_row`` is not listed, less that column."""
    return docs.join(stored(rows.select("_row"), "dropped-rows"), "_row", "left_anti").drop("_row")


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the classifier holds to be of low quality or toxic."""
    rows = keyed(docs)
    judged = quality.classify(rows.select("_row", "doc_id", "text", "source", "lang"), table(spark, data_dir, "labels"))
    return without(rows, judged.where("NOT keep")).select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies, the one with the smallest id."""
    rows = keyed(docs)
    classes = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_links > 0")
    copies = stored(classes.select(F.col("doc_id").alias("_row"), "class_id").join(rows.select("_row", "doc_id"), "_row"), "near-copies")
    first = copies.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return without(rows, copies.join(first, "_row", "left_anti")).select(*docs.columns)


def substring_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that stand in another document too; a text of which nothing is left goes."""
    # Ids and texts decide which document keeps a passage, so that it is the same one in every run; rows tell copies apart.
    key = F.shiftleft(F.xxhash64("doc_id", "text"), 32).bitwiseOR(F.col("_row").bitwiseAND(F.lit(0xFFFFFFFF)))
    cleaned = substrings.remove_repeated_passages(keyed(docs), key=key).where("removed_words = 0 OR text != ''")
    return cleaned.withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark passages."""
    return decontamination.find_benchmark(docs, table(spark, data_dir, "benchmark")).where(~F.col("contaminated")).select(*docs.columns)


def encoding_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the remaining texts for training and decodes them again; the digest tells whether the ids give the text back."""
    return docs.select("doc_id", pieces.encode_and_decode(spark, F.col("text")).alias("e")).select("doc_id", "e.*")


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", quality_stage),
    ("n-gram Jaccard join", near_duplicate_stage),
    ("substring dedup", substring_stage),
    ("benchmark decontamination", decontamination_stage),
    ("SentencePiece encoding", encoding_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a data folder, each stored and read again by the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
