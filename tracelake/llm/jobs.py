"""The corpus operators applied to the tables of a data folder, one job each.

Every job takes a session and the folder that holds ``documents.parquet`` and its sister tables, works on
all rows and whole texts, and returns one row per document, page or query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import (
    decontamination, filter_audit, language_model, main_text, near_duplicates, pieces, quality, resharding, simhash, substrings,
    token_counts, top_scores,
)
from tracelake.llm.common import new_folder, table

TOKEN_LIMIT = 2048
SHARDS = 16


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document; the digests show that a stored encoding is still valid."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", pieces.encoding_digests(spark, F.col("text")).alias("d")).select("doc_id", "d.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``TOKEN_LIMIT`` tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(spark, F.col("text")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and whether that contaminates it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, table(spark, data_dir, "benchmark").select("item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities that each document is of low quality or toxic, and whether it is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return quality.classify(docs, table(spark, data_dir, "labels")).select("doc_id", "p_low_quality", "p_toxic", "keep")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that it shares with others, each of which stays in one document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeated_passages(docs)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, and the number of its links."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, by integer inner product, of every vector whose id is divisible by 100."""
    vectors = top_scores.integer_vectors(table(spark, data_dir, "embeddings"))
    return top_scores.top_k(vectors, F.col("vec_id") % 100 == 0)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals the documents, at first kept together by source, over ``SHARDS`` shards of equal row counts."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")  # tells repeated rows apart
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source", place.alias("place"))
    shard = resharding.balanced_shard(docs, F.pmod(F.crc32("source"), F.lit(SHARDS)), SHARDS, F.col("place"))
    written = resharding.write_shards(docs, shard, new_folder(spark, "shards"))
    return written.select(
        "doc_id",
        resharding.text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model that learns from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return language_model.score_texts(docs, ~F.col("held_out"))


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_copies(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, for all orders in which they can run."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return filter_audit.filter_interactions(docs, table(spark, data_dir, "labels"))
