"""Successor chains learnt from completed cases, and synthetic traces drawn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.functions import synthetic_case_id
from tracelake.operators.cases import completed_cases
from tracelake.operators.ordering import DEFAULT_HOT_CASE_ROWS, SOURCE_ORDER, sequence_events
from tracelake.session import pinned

# Equal shares of probability in which the successors of an activity are looked up.
SHARES = 64
# Largest chain (activity pairs) that is sent to every task; beyond it, walks are joined with the chain step by step.
MAX_CHAIN_PAIRS = 100_000


def markov_transitions(log: DataFrame, cases: DataFrame, hot_case_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """First-order successor counts and probabilities over completed cases, in recorded order.

    Every event yields one pair; the last event of a case pairs with a null successor (the
    end state), so an activity named ``END`` stays an ordinary activity. Pairs are counted
    per case before the join with the case labels, so a huge case reaches the join as a
    few rows.
    """
    seq = sequence_events(log.select("case_id", "activity", "ts", "seq"), SOURCE_ORDER, hot_case_rows)
    per_case = seq.groupBy("case_id", "activity", "next_activity").agg(F.count(F.lit(1)).alias("_n"))
    done = completed_cases(cases).select("case_id")
    counted = per_case.join(done, "case_id", "left_semi").groupBy("activity", "next_activity").agg(
        F.sum("_n").alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("activity"))
    return counted.select(
        "activity", "next_activity", F.col("n").cast("bigint"), (F.col("n") / total).alias("probability")
    )


def chain_map(chain: DataFrame) -> DataFrame:
    """The chain as one row holding a map: activity -> successors with cumulative counts.

    Successors are ordered by name with the end (a null successor) last.
    """
    w = Window.partitionBy("activity").orderBy(F.col("next_activity").asc_nulls_last())
    cum = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_act = chain.select("activity", "next_activity", cum.cast("bigint").alias("cum")).groupBy("activity").agg(
        F.sort_array(F.collect_list(F.struct(F.col("cum"), F.col("next_activity").alias("next")))).alias("succ")
    )
    return per_act.agg(F.map_from_entries(F.collect_list(F.struct("activity", "succ"))).alias("chain"))


def successor_shares(chain: DataFrame) -> DataFrame:
    """The chain as a look-up table: ``activity, share, low, high, next``.

    The successors of an activity, the end included, lie side by side on the line from 0 to 1, each as long as its
    probability. The line is cut into ``SHARES`` pieces, with a row for every successor that reaches into a piece, so that
    a draw finds its successor by activity and piece among few, and walks that are all at one activity spread out.
    """
    so_far = Window.partitionBy("activity").orderBy(F.col("next_activity").asc_nulls_last())
    high, total = F.sum("n").over(so_far), F.sum("n").over(Window.partitionBy("activity"))
    line = chain.select("activity", F.col("next_activity").alias("next"), ((high - F.col("n")) / total).alias("low"), (high / total).alias("high"))
    pieces = F.sequence(F.floor(F.col("low") * SHARES), F.least(F.floor(F.col("high") * SHARES), F.lit(SHARES - 1)))
    return line.select("activity", F.explode(pieces).alias("share"), "low", "high", "next")


def _walk_with_map(chain: DataFrame, walks: DataFrame, start: str, max_length: int, seed: int) -> DataFrame:
    """Takes all steps of a walk at once, with the whole chain at hand as one map value."""
    walks = walks.select("i", chain_map(chain).scalar().alias("_chain"))
    chain_col = F.col("_chain")

    def step(acc, k):
        cur = F.try_element_at(acc.getField("acts"), F.lit(-1))
        succ = F.try_element_at(chain_col, cur)
        total = F.try_element_at(succ, F.lit(-1)).getField("cum")
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("walk"), F.col("i"), k), total)
        pick = F.try_element_at(F.filter(succ, lambda s: s.getField("cum") > draw), F.lit(1))
        stop = acc.getField("done") | succ.isNull() | (F.size(succ) == 0) | pick.getField("next").isNull()
        return F.when(
            stop,
            F.struct(acc.getField("acts").alias("acts"), F.lit(True).alias("done")),
        ).otherwise(
            F.struct(
                F.concat(acc.getField("acts"), F.array(pick.getField("next"))).alias("acts"),
                F.lit(False).alias("done"),
            )
        )

    init = F.struct(F.array(F.lit(start)).alias("acts"), F.lit(False).alias("done"))
    steps = F.sequence(F.lit(2), F.lit(max_length)) if max_length >= 2 else F.array().cast("array<int>")
    walked = F.aggregate(steps, init, step).getField("acts")
    return walks.select("i", walked.alias("activities"))


def _walk_with_joins(chain: DataFrame, walks: DataFrame, start: str, max_length: int, seed: int) -> DataFrame:
    """Takes each step of all walks together, in a join with the chain."""
    steps = pinned(successor_shares(chain))
    walks = walks.select("i", F.array(F.lit(start)).alias("activities"), F.lit(start).alias("at"))
    for k in range(2, max_length + 1):
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("walk"), "i", F.lit(k)), 11) / F.lit(float(1 << 53))
        drawn = walks.withColumn("draw", draw).withColumn("piece", F.floor(F.col("draw") * SHARES))
        found = drawn.join(steps, F.expr("at = activity AND piece = share AND draw >= low AND draw < high"), "left")
        walked = F.when(F.col("next").isNull(), F.col("activities")).otherwise(F.array_append("activities", F.col("next")))
        walks = found.select("i", walked.alias("activities"), F.col("next").alias("at"))
    return walks.select("i", "activities")


def generate_traces(
    spark: SparkSession,
    chain: DataFrame,
    n: int = 1000,
    start: str = "Create Fine",
    max_length: int = 20,
    seed: int = 42,
) -> DataFrame:
    """``n`` random walks on the chain, as ``(case_id, activities)``.

    A walk starts at ``start`` and stops on drawing the end, at an activity without
    successors, or at ``max_length`` activities. Draws depend on seed, walk and step alone. A chain of up to
    ``MAX_CHAIN_PAIRS`` pairs is sent to every task; a larger one is joined with the walks at each step.
    """
    chain = pinned(chain)
    walk = _walk_with_map if chain.count() <= MAX_CHAIN_PAIRS else _walk_with_joins
    walks = walk(chain, spark.range(n).select(F.col("id").alias("i")), start, max_length, seed)
    return walks.select(synthetic_case_id(F.col("i")).alias("case_id"), "activities")


def synthetic_log(traces: DataFrame) -> DataFrame:
    """One row per activity of each generated trace, with positions from 1."""
    return traces.select("case_id", F.posexplode("activities").alias("pos", "activity")).select(
        "case_id", "activity", (F.col("pos") + 1).cast("int").alias("event_position")
    )


def write_log_csv(log: DataFrame, path: str) -> None:
    """Writes a generated log as CSV with a header, under the XES attribute names, without timestamps."""
    out = log.select(
        F.col("case_id").alias("case:concept:name"),
        F.col("activity").alias("concept:name"),
        F.col("event_position"),
    )
    out.write.mode("overwrite").option("header", True).csv(path)
