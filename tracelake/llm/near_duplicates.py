"""Joining documents whose word n-gram sets are alike (Jaccard similarity), by MinHash banding.

Each distinct text gets a MinHash signature cut into bands. Texts that share a band are candidates; numbers of bands and rows follow
from the wanted recall. Candidates are gathered by component and compared on their full n-gram sets,
block against block, so that a large group of near copies is spread over many tasks and
no pair is ever written out: each task returns the number of links of its texts and whom they hang together with.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import Memo, prepare_workers, stored
from tracelake.llm.components import connected_components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999  # of pairs just at the similarity; more alike pairs are found more surely
BAND_ROWS = 6
BLOCK_NGRAMS = 1 << 20  # n-grams compared with as many others in one task at a time
BLOCK_TEXTS = 512

_word_hash = Memo(xxhash.xxh3_64_intdigest, limit=200_000)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """The bands needed for two texts of this similarity to share one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def ngrams(text: str | None, size: int = WORDS) -> np.ndarray:
    """Hashes of the distinct word n-grams; a shorter text is one n-gram, a text without words none."""
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        out = (out ^ h[i : i + n]) * _MIX[i % 5]
        out ^= out >> np.uint64(31)
    return np.unique(out)


def bands(grams: np.ndarray, n_bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash for each band of the MinHash signature; none for an empty set."""
    if not len(grams):
        return np.zeros(0, np.int64)
    rng = np.random.RandomState(7)
    factor = rng.randint(0, 1 << 31, n_bands * rows).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    offset = rng.randint(0, 1 << 31, n_bands * rows).astype(np.uint32)
    x = (grams >> np.uint64(32)).astype(np.uint32)
    low = np.full(n_bands * rows, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 4096):
        low = np.minimum(low, (factor[:, None] * x[None, at : at + 4096] + offset[:, None]).min(axis=1))
    out = np.arange(1, n_bands + 1, dtype=np.uint64)
    for column in low.reshape(n_bands, rows).T.astype(np.uint64):
        out = (out ^ column) * _MIX[0]
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Compares all texts of a block, or those of one block with those of another, on their full n-gram sets.

    Returns each text that has a link: the number of documents it is linked with, and the smallest text of those that hang together here.
    """
    ids, side, copies = (group[c].to_numpy() for c in ("text_id", "side", "copies"))
    grams = [np.asarray(g, np.int64) for g in group["grams"]]
    sizes = np.array([len(g) for g in grams], np.float32)
    values, column = np.unique(np.concatenate(grams), return_inverse=True)
    row = np.repeat(np.arange(len(grams)), sizes.astype(np.int64))
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(grams), len(grams)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        held = np.zeros((len(grams), 4096), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        common += held @ held.T
    alike = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    alike &= side[:, None] != side[None, :] if side.any() else ~np.eye(len(ids), dtype=bool)
    lowest = ids.copy()
    while True:
        now = np.minimum(lowest, np.where(alike, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (now == lowest).all():
            break
        lowest = now
    linked = alike.any(axis=1)
    return pd.DataFrame({"text_id": ids[linked], "links": (alike @ copies.astype(np.int64))[linked], "lowest": lowest[linked]})


def _candidate_components(signatures: DataFrame) -> DataFrame:
    """Texts that share a band with another, under the component that such bands tie together."""
    rows = signatures.select("text_id", F.explode("bands").alias("band"))
    leads = stored(rows.groupBy("band").agg(F.min("text_id").alias("lead"), F.max("text_id").alias("last")).where("lead < last").select("band", "lead"), "bands")
    links = rows.join(leads, "band").where("text_id != lead").select("text_id", "lead")
    tied = connected_components(links)
    return stored(tied.union(tied.select(F.col("component").alias("id"), "component").distinct()), "candidates")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Which blocks to compare: those of the same component whose texts differ little enough in size."""
    sizes = stored(members.groupBy("component", "step").agg(F.count("*").alias("n"), F.max("blocks").alias("blocks")), "block-sizes")
    other = sizes.select("component", F.col("step").alias("step2"), F.col("blocks").alias("blocks2"))
    pairs = sizes.join(other, "component").where("step2 = step AND n > 1 OR step2 = step + 1")
    pairs = pairs.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("block2", F.explode(F.sequence(F.lit(0), F.col("blocks2") - 1)))
    pairs = pairs.where("step2 > step OR block2 >= block").withColumn("pair", F.xxhash64("component", "step", "block", "step2", "block2"))
    first = pairs.select("pair", "component", "step", "block", F.lit(0).alias("side"))
    second = pairs.where("step2 > step OR block2 > block").select("pair", "component", F.col("step2").alias("step"), F.col("block2").alias("block"), F.lit(1).alias("side"))
    return first.union(second)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of five-word n-grams (lower case, split at white space)
    is ``similarity`` or more. ``n_links`` counts the other documents a document is linked with, copies included;
    ``n_copies`` those with the very same text, itself included. Documents that hang together by links share a class, named by its smallest
    ``doc_id``. A text of fewer words is one n-gram; a null or wordless text is linked with none. Rows without a
    ``doc_id`` are classes of their own without a name; a repeated ``doc_id`` gives one row for each of its rows.
    """
    prepare_workers(docs.sparkSession)
    n_bands = band_count(similarity, recall)

    @F.pandas_udf("array<long>")
    def band_hashes(texts: pd.Series) -> pd.Series:
        found = pd.Series([bands(ngrams(t), n_bands) for t in texts])
        _word_hash.clear()  # the worker may go on with other work
        return found

    @F.pandas_udf("array<long>")
    def gram_hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t).view(np.int64) for t in texts])

    digest = F.md5("text")
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    signed = known.select("doc_id", digest.alias("digest"), band_hashes("text").alias("bands"))
    texts = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    texts = stored(texts.where(F.size("bands") > 0), "distinct-texts")
    candidates = _candidate_components(texts)

    members = candidates.join(texts.select("text_id", "digest", "copies"), F.col("id") == F.col("text_id")).drop("id")
    grams = known.select(F.col("doc_id").alias("text_id"), digest.alias("digest"), "text").join(members, ["text_id", "digest"]).dropDuplicates(["text_id"])
    grams = grams.select("text_id", "component", "copies", gram_hashes("text").alias("grams"))
    # Texts as alike as asked for differ by one step at most.
    members = stored(grams.withColumn("step", F.floor(F.log(F.size("grams")) / -math.log(similarity)).cast("int")), "candidate-texts")
    fit = F.greatest(F.lit(1), F.least(F.lit(BLOCK_TEXTS), (BLOCK_NGRAMS * F.pow(F.lit(similarity), F.col("step") + 1)).cast("int")))
    counts = stored(members.groupBy("component", "step").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / fit).cast("int")).drop("n"), "blocks")
    members = members.join(counts, ["component", "step"]).withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))

    compared = members.join(stored(_block_pairs(members.drop("grams")), "block-pairs"), ["component", "step", "block"])
    compared = compared.select("pair", "side", "text_id", "copies", "grams").groupBy("pair")
    found = stored(compared.applyInPandas(lambda g: compare(g, similarity), "text_id long, links long, lowest long"), "links")
    classes = connected_components(found.select("text_id", "lowest"))
    links = found.groupBy("text_id").agg(F.sum("links").alias("links")).join(classes, F.col("text_id") == F.col("id"), "left").drop("id")
    named = texts.select("digest", "text_id", "copies").join(links, "text_id", "left")
    named = stored(named.select("digest", F.coalesce("component", "text_id").alias("class_id"), "copies", F.coalesce("links", F.lit(0)).alias("links")), "classes")
    out = docs.select("doc_id", digest.alias("digest")).join(named, "digest", "left")
    own = F.col("doc_id").isNull() | F.col("class_id").isNull()
    return out.select(
        "doc_id",
        F.when(own, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(own, 0).otherwise(F.col("links") + F.col("copies") - 1).cast("long").alias("n_links"),
        F.when(own, 1).otherwise(F.col("copies")).cast("long").alias("n_copies"),
    )
