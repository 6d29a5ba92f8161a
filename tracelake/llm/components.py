"""Connected components of a link table, kept on the cluster at every step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links every ``b`` of the same ``a`` to the smallest id among them and ``a``."""
    smallest = stored(links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")), "smallest-neighbours")
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with over any number of steps.

    ``links`` has two columns of ids, in either order and with repeats; links with a null count as none. Alternates
    between tying each node's larger neighbours and its smaller ones to the smallest, until nothing changes,
    which takes a few rounds even for long chains.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a != b).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        tied = _to_smallest(stored(large, "links"))
        small = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(tied.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a != b").distinct(), "links")
