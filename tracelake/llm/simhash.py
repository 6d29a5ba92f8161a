"""Near-duplicate documents by SimHash fingerprints, with covering locality-sensitive hashing.

Every fingerprint goes into ``2 ** (radius + 1) - 1`` tables, each of which reads the bits of its own mask. The masks follow from a linear
code: bit ``i`` has a vector of ``radius + 1`` binary digits, and the table of vector ``v`` reads the bits whose vectors have
an odd product with ``v``. For any ``radius`` bits some ``v`` has an even product with all of them, so two
fingerprints that differ in no more bits always meet in some table: no pair is missed.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import prepare_workers, stored
from tracelake.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is 1 if it is set in the hashes of more than half of the shingles."""
    words = (text or "").encode().lower().split()  # of bytes, both heed ASCII only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(size, len(words)))))
    ones = np.zeros(BITS, np.int64)
    for some in batched(shingles, 8192):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in some], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    count = max(1, len(words) - size + 1)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The masks of all tables, as unsigned numbers."""
    vectors = range(1, 2 ** (radius + 1))
    own = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (own[i] & v).bit_count() % 2) for v in vectors]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(nodes: DataFrame) -> DataFrame:
    """Links that tie together all ``nodes`` (structs with a ``fingerprint``) that differ in two bits or fewer.

    In a table, fingerprints that meet differ only in the bits outside its mask. Two of them are linked exactly if they have a
    common neighbour at one flip of such a bit or none. All around one neighbour are linked with each other, and there are
    at most as many as bits, so each neighbour gives a small star instead of pairs, however many fingerprints meet.
    """
    masks = covering_masks()
    tables = F.array(*(F.struct(F.lit(t).alias("table"), F.col("node.fingerprint").bitwiseAND(F.lit(signed(m))).alias("key")) for t, m in enumerate(masks)))
    entries = nodes.select("node", F.inline(tables))
    met = entries.groupBy("table", "key").agg(F.min("node.fingerprint").alias("low"), F.max("node.fingerprint").alias("high"))
    met = stored(met.where("low < high").select("table", "key"), "met-fingerprints")
    free = [[signed(1 << i) for i in range(BITS) if not m >> i & 1] for m in masks]
    near = F.concat(F.array(F.lit(0).cast("long")), F.get(F.lit(free), F.col("table")))
    around = entries.join(met, ["table", "key"]).select("table", "node", F.explode(near).alias("flip"))
    around = around.groupBy("table", F.col("node.fingerprint").bitwiseXOR(F.col("flip")).alias("centre")).agg(F.collect_list("node").alias("nodes"))
    stars = around.where(F.size("nodes") > 1).select(F.array_min("nodes").alias("low"), F.explode("nodes").alias("node"))
    return stars.where("low != node").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``; others play no role).

    Shingles are three words in a row, in lower case and split at ASCII white space; a shorter text is one shingle. Fingerprints that differ in
    ``RADIUS`` bits or fewer are linked, and ``component_id`` is the smallest ``doc_id`` reached over any number of links.
    A null or wordless text has the fingerprint 0, which is linked like any other. Each row of a repeated ``doc_id`` counts by its own text.
    A row without a ``doc_id`` links nothing and has no component. An empty table gives no rows.
    """
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([signed(simhash(t)) for t in texts], dtype="int64")

    marked = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    distinct = marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    # Ordered by doc_id, so the smallest node of a component names its smallest document.
    nodes = stored(distinct.select("fingerprint", F.struct("doc_id", "fingerprint").alias("node")), "distinct-fingerprints")
    tied = connected_components(links(nodes))
    named = nodes.join(tied, F.col("node") == F.col("id"), "left")
    named = stored(named.select("fingerprint", F.coalesce("component", "node")["doc_id"].alias("component_id")), "components")
    out = marked.join(named, "fingerprint", "left")
    return out.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
