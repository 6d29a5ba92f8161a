"""How text filters interact: what each one removes at each place of every order in which they can run.

A document is reduced to its mask, the letters of the filters that it fails. Documents of one part with the same mask are one
cell, so a part of any size is at most 32 cells. Every cell folds across the array of all orders, which gives its
counts at each step of each order, and the cells of a part are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.common import stored

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"

ORDERS = ["".join(p) for p in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space only."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")


def text_failures(text: Column, found: Column) -> Column:
    """Those of the filters A to D that a text with these words fails: too short, repetitive, in capitals, with symbols."""
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = {
        "A": F.size(found) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(found)) < MIN_DISTINCT_PERCENT * F.size(found),
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(SYMBOLS),
    }
    return F.concat(*(F.when(f, name).otherwise("") for name, f in failed.items()))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, ``n``, ``good`` and ``toxic``: documents by the filters they fail.

    Filter E, a text that an earlier document has, needs no join of texts: every document counts as failing it at
    first, and then the earliest one of each text moves to the cell without E.
    """
    is_one = lambda c: F.max(F.when(F.col(c) == 1, 1).otherwise(0))
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    read = read.withColumn("words", words(F.col("text")))
    judged = read.select("doc_id", "part", F.md5("text").alias("digest"), text_failures(F.col("text"), F.col("words")).alias("mask"))
    judged = stored(judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged-documents")

    earliest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "mask", "good", "toxic"))
    first = judged.groupBy("digest").agg(earliest.alias("d")).select("d.*")
    row = lambda mask, n: F.struct(mask.alias("mask"), F.lit(n).alias("n"), (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))
    repeated = F.concat("mask", F.lit("E"))
    moved = first.select("part", F.inline(F.array(row(F.col("mask"), 1), row(repeated, -1))))
    cells = judged.select("part", F.inline(F.array(row(repeated, 1)))).union(moved)
    return cells.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))).where("n > 0")


def fold(cell: Column) -> Column:
    """The counts of one cell at every step of every order, as one array in the order of ``ORDERS``."""

    def step(state: Column, name: Column) -> Column:
        failed = F.contains(cell["mask"], name)
        lost = state["alive"] & failed
        weight = lambda when, c="n": F.when(when, cell[c]).otherwise(F.lit(0).cast("long"))
        counts = F.struct(
            weight(state["alive"] & ~failed).alias("kept"),
            weight(lost).alias("removed"),
            weight(failed & ~state["alive"]).alias("redundant"),
            weight(failed & (F.length(cell["mask"]) == 1)).alias("unique_fails"),
            weight(lost, "good").alias("good_lost"),
            weight(lost, "toxic").alias("toxic_lost"),
        )
        return F.struct((state["alive"] & ~failed).alias("alive"), F.array_append(state["steps"], counts).alias("steps"))

    none = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>")
    walk = lambda order: F.aggregate(F.split(order, ""), F.struct(F.lit(True).alias("alive"), none.alias("steps")), step, lambda s: s["steps"])
    return F.flatten(F.transform(F.lit(ORDERS), walk))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for every ``part``, ``filter_order`` and ``step`` with the counts of the filter that runs there.

    ``docs`` has ``doc_id``, ``text`` and ``source``, the part; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Other columns play no role.
    ``kept`` documents are left after the step, ``removed`` ones go there, and ``redundant`` ones fail its filter but went
    before; ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are those of the removed with such a label. ``shapley`` adds up what
    the filter removes over all orders: divided by their number, its fair share of all removals.

    A null text is empty and a null source is the empty part. A document without a ``doc_id`` comes after all others with its text and
    has no label; of rows that repeat both ``doc_id`` and text one is the first. A label given twice counts if any of its rows has it.
    An empty table gives no rows.
    """
    cells = failure_cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))  # 32 at most
    add = lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in COUNTS))
    zero = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(c) for c in COUNTS)), len(ORDERS) * len(FILTERS))
    summed = cells.select("part", F.aggregate("cells", zero, lambda total, cell: F.zip_with(total, fold(cell), add)).alias("counts"))
    steps = summed.select("part", F.posexplode("counts").alias("at", "c")).select(
        "part",
        F.get(F.lit(ORDERS), F.floor(F.col("at") / len(FILTERS)).cast("int")).alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).alias("step"),
        "c.*",
    )
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(same_filter))
