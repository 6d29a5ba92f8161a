"""Exact top-k search by inner product with a three-phase uniform threshold.

A score is the sum of partial scores, one from each slice of the vector components. Phase one gathers the best
entries of each slice's list and resolves them; the k-th best score found is a safe cutoff. A vector that reaches
the cutoff must reach an equal share of it in at least one slice, so phase two sends the cutoff to all blocks of
vectors and collects only entries above that share. Phase three resolves the missing partial scores of these and keeps the best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.common import prepare_workers, stored

SLICES = 2
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, each component times ``scale`` rounded down.

    Vectors that are null, empty or hold a null or non-finite component are left out, as are rows without an id. Of rows
    that repeat an id the smallest vector counts.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return valid.select("vec_id", scaled.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Scores of all queries and vectors for each slice, exact as integers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2**52 else np.int64  # beyond that, floating point would round
    parts = zip(np.array_split(queries.astype(kind), SLICES, axis=1), np.array_split(vectors.astype(kind), SLICES, axis=1))
    return [q @ v.T for q, v in parts]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, the smaller id first among equals."""
    if len(ids) > 4 * k:  # drop what is surely below the k-th score before sorting
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The entries of a block of vectors that a block of queries needs from it.

    Without a cutoff these are the best of each slice's list; with one, all that reach it, of which the k best suffice.
    """
    out = []
    if len(queries) and len(vectors):
        ids, parts = vectors["vec_id"].to_numpy(), _partial_scores(_matrix(queries["v"]), _matrix(vectors["v"]))
        for n, (query, cutoff) in enumerate(zip(queries["query_id"], queries["cutoff"])):
            lists = [p[n] for p in parts]
            if pd.isna(cutoff):
                size = min(k + 1, len(ids))
                found = np.unique(np.concatenate([np.argpartition(p, len(p) - size)[-size:] for p in lists]))
            else:
                found = np.flatnonzero(np.logical_or.reduce([p >= cutoff / SLICES for p in lists]))
            found = found[ids[found] != query]
            scores = sum(p[found] for p in lists)
            if not pd.isna(cutoff):
                found, scores = found[scores >= cutoff], scores[scores >= cutoff]
            best = _best(ids[found], scores, k)
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found[best]], "score": scores[best].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Ranks each query's entries, best first; Spark already drops lower ranks before the exchange."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best other vectors for each query vector.

    ``vectors`` has ``vec_id`` and an integer array ``v``, without repeated ids; ``is_query`` says which rows are queries. A query
    is compared with vectors of its own length. Ties go to the smaller ``vec_id``; a query without any other vector has
    no rows. Scores must fit a long. Queries and vectors meet in blocks of bounded size.
    """
    prepare_workers(vectors.sparkSession)
    vectors = stored(vectors.select("vec_id", "v", F.size("v").alias("length"), is_query.alias("is_query")), "vectors")
    n_vectors, n_queries = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    vector_blocks, query_blocks = n_vectors // BLOCK_VECTORS + 1, n_queries // BLOCK_QUERIES + 1

    def all_blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    placed = vectors.withColumn("vector_block", F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks)).cast("int"))
    placed = placed.select("vec_id", "v", "length", "vector_block", all_blocks(query_blocks).alias("query_block"))
    queries = vectors.where("is_query").select(F.col("vec_id").alias("query_id"), "v", "length")
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
    keys = ["length", "vector_block", "query_block"]

    def search(wanted: DataFrame) -> DataFrame:
        sent = wanted.select("*", all_blocks(vector_blocks).alias("vector_block")).groupBy(*keys)
        return sent.cogroup(placed.groupBy(*keys)).applyInPandas(lambda q, v: search_block(q, v, k), "query_id long, vec_id long, score long")

    gathered = _ranked(search(queries.withColumn("cutoff", F.lit(None).cast("double"))), k)
    cutoffs = gathered.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("cutoff"))
    # A query with fewer than k others has no cutoff; the lowest one makes it collect them all.
    asked = stored(queries.join(cutoffs, "query_id", "left").fillna(-1e300, "cutoff"), "cutoffs")
    return _ranked(search(asked), k).select("query_id", "rank", "vec_id", "score")
