"""Removing passages that repeat across documents, by content-defined chunking.

Texts are compared word by word. Every stretch of ``PASSAGE_WORDS`` words belongs to the chunk of the run of ``ANCHOR_WORDS``
words in it that has the least hash, its anchor. That choice depends on nothing but the stretch itself, so stretches that are
equal have equal anchors wherever they stand, and none of them is missed. Anchors are few, and only the chunks of those that
several documents hold are compared stretch by stretch. What is removed is covered by equal stretches, to the exact word.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import prepare_workers, stored

PASSAGE_WORDS = 51  # a shared passage goes if it has so many words or more
ANCHOR_WORDS = 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD = re.compile(rb"\S+")


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def stretches(text: str | None, n_words: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The anchor and the digest of the stretch of ``n_words`` words that starts at each word of a text."""
    words = (text or "").encode().split()
    if len(words) < n_words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    up, down = (np.cumprod(np.full(len(words), b, np.uint64)) for b in (_BASE, _INVERSE))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up)])
    runs = lambda n: (total[n:] - total[:-n]) * down[: len(total) - n]  # equal for equal words, wherever they start
    anchor = min(ANCHOR_WORDS, n_words)
    return _least(runs(anchor), n_words - anchor + 1).view(np.int64), runs(n_words).view(np.int64)


def without_stretches(text: str | None, starts: np.ndarray | None, n_words: int = PASSAGE_WORDS) -> tuple[str | None, int]:
    """The text without the stretches that start at the given words, and the number of words removed."""
    if starts is None or not len(starts):
        return text, 0
    data = text.encode()
    begins = [m.start() for m in _WORD.finditer(data)]
    change = np.zeros(len(begins) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n_words, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    begins.append(len(data))
    kept, at = [], 0
    for first, last in edges.reshape(-1, 2):
        kept.append(data[at : begins[first]])
        at = begins[last]
    return b"".join([*kept, data[at:]]).decode().strip(), int(gone.sum())


def remove_repeated_passages(docs: DataFrame, min_words: int = PASSAGE_WORDS, key: Column | None = None) -> DataFrame:
    """Replaces ``text`` by what is left of it and adds ``removed_words`` to every document.

    A passage of ``min_words`` words or more stays in the document with the smallest ``key``, a long, and goes from
    all others; of whole copies that long, all but one become empty. Words are what stands between ASCII white space, which
    itself is not compared. Repetition within one document counts as none, and rows of equal key are one document; without a
    ``key`` it is a hash of ``doc_id`` and text. Null texts stay null, empty ones empty. Texts without repeated passages stay as they are to the last byte.
    """
    prepare_workers(docs.sparkSession)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text") if key is None else key)

    @F.pandas_udf("array<long>")
    def anchors(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(stretches(t, min_words)[0]) for t in texts])

    @F.pandas_udf("array<struct<start:int,digest:long>>")
    def candidates(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        out = []
        for text, shared in zip(texts, repeated):
            anchor, digest = stretches(text, min_words)
            at = np.flatnonzero(np.isin(anchor, shared))
            out.append([{"start": s, "digest": d} for s, d in zip(at.tolist(), digest[at].tolist())])
        return pd.Series(out)

    @F.pandas_udf("text string, removed_words long")
    def cleaned(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_stretches(t, s, min_words) for t, s in zip(texts, starts)], columns=["text", "removed_words"])

    def held_by_several(rows: DataFrame, what: str) -> DataFrame:
        # As a stored table they join by a plain shuffle, whose hot partitions Spark splits.
        owners = rows.groupBy(what).agg(F.min("_key").alias("owner"), F.max("_key").alias("other")).where("owner < other")
        return stored(owners.select(what, "owner"), f"{what}-owners")

    held = stored(keyed.select("_key", F.explode(anchors("text")).alias("anchor")), "anchors")
    shared = held.join(held_by_several(held, "anchor"), "anchor").groupBy("_key").agg(F.collect_set("anchor").alias("_shared"))
    compared = keyed.select("_key", "text").join(stored(shared, "shared-anchors"), "_key")
    compared = stored(compared.select("_key", F.explode(candidates("text", "_shared")).alias("c")).select("_key", "c.*"), "candidates")
    copied = compared.join(held_by_several(compared, "digest"), "digest").where(F.col("_key") != F.col("owner"))
    copied = stored(copied.groupBy("_key").agg(F.collect_set("start").alias("_starts")), "copied-stretches")

    joined = keyed.join(copied, "_key", "left").withColumn("_cleaned", cleaned("text", "_starts"))
    columns = [F.col("_cleaned.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "removed_words"]
    return joined.select(*columns, F.col("_cleaned.removed_words").alias("removed_words"))
