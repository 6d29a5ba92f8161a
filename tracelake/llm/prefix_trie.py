"""The trie of conversation prefixes: how often each beginning recurs, and what sharing it would save.

A node stands for one sequence of first turns. Totals of its subtree come from time-forward processing: nodes are sorted by reverse level
order, so every child comes before its parent and leaves its totals in a priority queue, from which the parent takes them when
its turn comes. The trie is cut into shards below the nodes that very many conversations pass through. Each shard
is added up on its own, and then those few top nodes across the totals of all shard roots.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.common import prepare_workers, stored
from tracelake.operators.ordering import DEFAULT_HOT_CASE_ROWS, SOURCE_ORDER, sequence_events

ROOT = "0:0"
SHARD_CONVERSATIONS = 1000  # a subtree of no more conversations stays in one shard
MAX_TOP_NODES = 100_000  # nodes above the shards; shards grow with the table to keep to it
SEGMENT_TURNS = 1 << 20
QUEUE_ITEMS = 200_000
DIGEST_IDS = 1 << 16


class SpillingQueue:
    """A priority queue that writes its items to a sorted run on disk whenever ``limit`` of them are in memory.

    The runs are scratch files of the task, gone when it ends or is run again elsewhere.
    """

    def __init__(self, limit: int = QUEUE_ITEMS):
        self.limit, self.items, self.runs, self.heads = limit, [], [], []

    def push(self, item: tuple) -> None:
        heappush(self.items, item)
        if len(self.items) >= self.limit:
            run = tempfile.TemporaryFile()
            for each in sorted(self.items):
                pickle.dump(each, run)
            run.seek(0)
            self.items = []
            self.runs.append(run)
            self._advance(len(self.runs) - 1)

    def _advance(self, run: int) -> None:
        try:
            heappush(self.heads, (pickle.load(self.runs[run]), run))
        except EOFError:
            self.runs[run].close()

    def least(self) -> tuple | None:
        return min(self.items[:1] + [head for head, _ in self.heads[:1]], default=None)

    def pop(self) -> tuple:
        if self.heads and (not self.items or self.heads[0][0] < self.items[0]):
            item, run = heappop(self.heads)
            self._advance(run)
            return item
        return heappop(self.items)


def add_up(batches: Iterator[pd.DataFrame], limit: int = QUEUE_ITEMS) -> Iterator[pd.DataFrame]:
    """Fills in the totals of nodes that come in reverse level order, deepest first and then by name.

    The totals that a node brings along are those of children elsewhere; ``up`` is its parent, if that follows here.
    """
    queue = SpillingQueue(limit)
    for nodes in batches:
        totals = []
        for depth, node, up, n_convs, tokens, children, leaves, saved in zip(
            *(nodes[c] for c in ("depth", "node", "up", "n_convs", "tokens", "n_children", "n_leaves", "saved_tokens"))
        ):
            while (first := queue.least()) and first[:2] == (-depth, node):
                children, leaves, saved = children + 1, leaves + first[2], saved + first[3]
                queue.pop()
            leaves, saved = leaves if children else 1, saved + (n_convs - 1) * tokens
            totals.append((children, leaves, saved))
            if up:
                queue.push((1 - depth, up, leaves, saved))
        nodes[["n_children", "n_leaves", "saved_tokens"]] = pd.DataFrame(totals, index=nodes.index, dtype="int64", columns=range(3))
        yield nodes


def prefixes(turns: DataFrame, segment: int = SEGMENT_TURNS, hot_rows: int = DEFAULT_HOT_CASE_ROWS) -> DataFrame:
    """Every prefix of every conversation: ``conv_id, depth, node, parent, tokens, is_end``.

    A node's name is the exclusive or of hashes of its turns, each salted with its position. That can be taken in
    parts, so a conversation of very many turns is spread over tasks in segments.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    read = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.length(text).alias("tokens"))
    read = stored(read, "turns").select(F.col("conv_id").alias("case_id"), F.struct("turn", "a", "b").alias("seq"), "tokens", F.lit("").alias("activity"), F.lit(None).cast("timestamp").alias("ts"))
    placed = sequence_events(read, SOURCE_ORDER, hot_rows).select(
        F.col("case_id").alias("conv_id"), F.col("event_position").alias("depth"), F.col("next_seq").isNull().alias("is_end"), "tokens",
        F.xxhash64("event_position", "seq.a").alias("a"), F.xxhash64("seq.b", "event_position").alias("b"),
        F.floor((F.col("event_position") - 1) / segment).alias("segment"),
    )
    so_far = Window.partitionBy("conv_id", "segment").orderBy("depth")
    local = stored(placed.withColumns({"all_a": F.bit_xor("a").over(so_far), "all_b": F.bit_xor("b").over(so_far)}), "turn-hashes")
    # One row for each full segment, so at most one for every ``segment`` turns of the table.
    before = Window.partitionBy("conv_id").orderBy("segment")
    full = local.where(F.col("depth") % segment == 0)
    carried = full.select("conv_id", (F.col("segment") + 1).alias("segment"), F.bit_xor("all_a").over(before).alias("from_a"), F.bit_xor("all_b").over(before).alias("from_b"))
    whole = local.join(F.broadcast(carried), ["conv_id", "segment"], "left").fillna(0, ["from_a", "from_b"])
    a, b = (F.col(f"all_{c}").bitwiseXOR(F.col(f"from_{c}")) for c in "ab")
    name = lambda a, b: F.concat(F.hex(a), F.lit(":"), F.hex(b))
    return whole.select("conv_id", "depth", name(a, b).alias("node"), name(a.bitwiseXOR(F.col("a")), b.bitwiseXOR(F.col("b"))).alias("parent"), "tokens", "is_end")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS, **split) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for every conversation the node at which it ends (``conv_id``, ``node``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; others play no role. Turns are taken in the order of ``turn``, null first; equal
    numbers follow in an order that depends on role and text alone. Null roles and texts are empty, rows without a ``conv_id`` take no
    part, and repeated rows are turns of their own. ``conversations`` may name conversations without any turn, which end at the root.
    Without any conversation there is no node.

    A node has its name ``node``, ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included) and ``saved_tokens``: the characters that need not be read again
    if each shared turn of its subtree were read once.
    """
    prepare_workers(turns.sparkSession)
    steps = prefixes(turns, **split)
    started = steps.where("depth = 1").select("conv_id", F.lit(False).alias("is_end"))
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(started, "conv_id", "left_anti")
        started = started.union(silent.select("conv_id", F.lit(True)))
    roots = started.select("conv_id", F.lit(0).alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("tokens"), "is_end")
    steps = stored(steps.union(roots), "prefixes")

    nodes = stored(steps.groupBy("depth", "node", "parent", "tokens").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie-nodes")
    limit = max(shard_conversations, steps.count() // MAX_TOP_NODES)
    top = stored(nodes.where(F.col("n_convs") > limit), "top-nodes")  # no more than MAX_TOP_NODES
    below = lambda df: df.join(F.broadcast(top.select("node")), "node", "left_anti")
    shards = below(steps).groupBy("conv_id").agg(F.min(F.struct("depth", "node")).alias("s")).select("conv_id", F.col("s.node").alias("shard"))

    schema = "node string, shard string, parent string, up string, depth int, tokens int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    columns = [c.split()[0] for c in schema.split(", ")]
    downward = [F.col("depth").desc(), F.col("node")]
    none = {c: F.lit(0).cast("long") for c in columns[-3:]}
    inner = below(nodes).join(shards, "conv_id").withColumn("up", F.when(F.col("node") != F.col("shard"), F.col("parent"))).withColumns(none)
    inner = stored(inner.select(columns).repartition("shard").sortWithinPartitions(downward).mapInPandas(add_up, schema), "shard-totals")

    shard_roots = inner.where("node = shard")
    received = shard_roots.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    outer = top.join(received, "node", "left").fillna(0, columns[-3:]).withColumns({"shard": F.lit(None).cast("string"), "up": F.col("parent")})
    outer = outer.select(columns).repartition(1).sortWithinPartitions(downward).mapInPandas(add_up, schema)

    named = lambda df: df.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    within = inner.where("node != shard").join(named(inner), "parent")  # such a parent has no more children than its shard conversations
    across = shard_roots.union(outer).join(F.broadcast(named(top)), "parent", "left")
    trie = within.unionByName(across).select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie, steps.where("is_end").select("conv_id", "node")


def list_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``sha256``: the digest of the ids of all conversations that end there, in ascending order with commas between.

    Ids are first joined in ranges of ``DIGEST_IDS``, so a node at which very many end reaches its task as a stream of a few long texts.
    """
    part = ends.groupBy("node", F.floor(F.col("conv_id") / DIGEST_IDS).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for rows in batches:
            done = []
            for node, ids in zip(rows["node"], rows["ids"]):
                if node == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["node", "sha256"])

    return part.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInPandas(digest, "node string, sha256 string")
