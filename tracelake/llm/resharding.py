"""Evening out shards while moving the fewest bytes.

Each old shard's documents are grouped into blocks by size. A minimum-cost flow decides how many documents of which
blocks leave which shard, given the shards' present row counts and their new capacities; a document that moves costs its bytes.
Exact cut points then turn the flow into a rule on a document's own columns, and the shards concerned are written anew.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.common import stored

Arc = list  # from, to, free capacity, cost


def min_cost_flow(arcs: list[tuple[object, object, int, float]], source: object, sink: object) -> list[int]:
    """The flow on each arc that sends as much as possible at the least cost, by successive cheapest paths."""
    net: list[Arc] = []
    for a, b, capacity, cost in arcs:
        net += [[a, b, capacity, cost], [b, a, 0, -cost]]
    leaving = defaultdict(list)
    for i, arc in enumerate(net):
        leaving[arc[0]].append(i)
    while True:
        cost, via, queue = {source: 0.0}, {}, [source]
        for node in queue:
            for i in leaving[node]:
                _, to, free, c = net[i]
                if free and cost[node] + c < cost.get(to, float("inf")) - 1e-9:
                    cost[to], via[to] = cost[node] + c, i
                    queue.append(to)
        if sink not in cost:
            return [net[2 * i + 1][2] for i in range(len(arcs))]
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = net[via[node]][0]
        amount = min(net[i][2] for i in path)
        for i in path:
            net[i][2] -= amount
            net[i ^ 1][2] += amount


def capacities(counts: dict[int, int], shards: int) -> list[int]:
    """Row counts at most one apart; the fullest shards keep the odd rows."""
    each, odd = divmod(sum(counts.values()), shards)
    fullest = sorted(range(shards), key=lambda s: (-counts.get(s, 0), s))[:odd]
    return [each + (s in fullest) for s in range(shards)]


def plan_transfers(blocks: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Transfers ``(old shard, new shard, rows)`` for blocks ``(old shard, rows, bytes)``; the smallest documents leave first."""
    counts: dict[int, int] = defaultdict(int)
    for old, rows, _ in blocks:
        counts[old] += rows
    arcs = [("all", ("old", old), n, 0) for old, n in counts.items()]
    arcs += [(("old", s), ("new", s), n, 0) for s, n in counts.items() if 0 <= s < shards]
    arcs += [(("old", old), "moved", rows, size / rows) for old, rows, size in blocks]
    arcs += [("moved", ("new", s), sum(counts.values()), 0) for s in range(shards)]
    arcs += [(("new", s), "end", n, 0) for s, n in enumerate(capacities(counts, shards))]
    leaving: dict[int, int] = defaultdict(int)
    arriving: dict[int, int] = defaultdict(int)
    for (a, b, *_), flow in zip(arcs, min_cost_flow(arcs, "all", "end")):
        if b == "moved":
            leaving[a[1]] += flow
        elif a == "moved":
            arriving[b[1]] += flow
    transfers, places = [], [[s, n] for s, n in sorted(arriving.items()) if n]
    for old, n in sorted(leaving.items()):
        while n:
            rows = min(n, places[0][1])
            transfers.append((old, places[0][0], rows))
            n -= rows
            places[0][1] -= rows
            if not places[0][1]:
                places.pop(0)
    return transfers


def cut_points(rows: DataFrame, ranks: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``(size, key)`` of the row at each ``(old shard, rank)`` in the order of size and key.

    Narrows each rank down level by level with counts, so no shard is ever sorted as a whole.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("high", F.shiftright("key", 48))
    source = rows.groupBy("old", "size").agg(F.count("*").alias("n"))
    at = spark.createDataFrame([(i, old, rank) for i, (old, rank) in enumerate(ranks)], "cut int, old int, left long")
    known = ["old"]
    for level in ("size", "high", "key"):
        counts = source.join(F.broadcast(at), known).groupBy("cut", "left", level).agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("cut").orderBy(level))
        hit = counts.withColumn("upto", upto).where("upto >= left AND upto - n < left").select("cut", level, (F.col("left") - F.col("upto") + F.col("n")).alias("left"))
        at = spark.createDataFrame(at.drop("left").join(hit, "cut").collect(), f"cut int, {', '.join(f'{c} long' for c in known)}, {level} long, left long")
        at = at.withColumn("old", F.col("old").cast("int"))
        known.append(level)
        source = rows.withColumn("n", F.lit(1))
    return [(r["size"], r["key"]) for r in at.orderBy("cut").collect()]


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shard(docs: DataFrame, old_shard: Column, shards: int, row_key: Column | None = None) -> Column:
    """The shard of each document after evening out the row counts, as a rule on ``text``, the old shard and ``row_key``.

    Counts end up at most one apart if ``row_key``, a long, differs from row to row. It defaults to a hash of ``doc_id``; rows that
    then repeat an id and a size stay together, so they can shift a count by their number.
    A null old shard counts as shard 0.
    """
    old, size, key = F.coalesce(old_shard.cast("int"), F.lit(0)), text_size(F.col("text")), F.xxhash64("doc_id") if row_key is None else row_key
    rows = stored(docs.select(old.alias("old"), size.alias("size"), key.alias("key")), "document-sizes")
    step = F.floor(F.log2("size") * 2)
    blocks = rows.groupBy("old", step.alias("step")).agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).orderBy("old", "step").collect()
    transfers = plan_transfers([(b["old"], b["rows"], b["bytes"]) for b in blocks], shards)
    if not transfers:
        return old
    sent: dict[int, int] = defaultdict(int)
    ranks = []
    for source, _, n in transfers:
        sent[source] += n
        ranks.append((source, sent[source]))
    rule = None
    for (source, target, _), (last_size, last_key) in zip(transfers, cut_points(rows, ranks)):
        upto = (old == source) & ((size < last_size) | (size == last_size) & (key <= last_key))
        rule = F.when(upto, target) if rule is None else rule.when(upto, target)
    return rule.otherwise(old)


def write_shards(docs: DataFrame, shard: Column, path: str, only: list[int] | None = None) -> DataFrame:
    """Writes documents as one folder of files per shard and returns them as read back, with ``shard`` and ``slot``.

    ``only`` names the shards to write where the others are unchanged. ``slot`` numbers the rows of a shard from 0
    in the order of its files. Spark splits large shards over several files and tasks.
    """
    placed = docs.withColumn("shard", shard.cast("int"))
    if only is not None:
        placed = placed.where(F.col("shard").isin(only))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    schema = placed.select(*(c for c in placed.columns if c != "shard"), "shard").schema
    written = docs.sparkSession.read.schema(schema).parquet(path).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = written.groupBy("shard", "_file").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(files.select("_file", before.alias("_start")), "file-starts")
    return written.join(starts, "_file").withColumn("slot", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")
