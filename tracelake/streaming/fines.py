"""Structured Streaming jobs over fine events as they land.

Every job keeps a stored table current and survives restarts: progress lives in the
query's checkpoint folder, and each micro-batch writes its output under
``.../gen=<g>/batch_id=<id>`` (``g`` is ``id // COMPACT_EVERY``) with overwrite, so a batch
replayed after a failure replaces its own earlier attempt instead of adding to it. Readers
take the latest row per key (or the sum, for transition deltas). Every ``COMPACT_EVERY``
batches the merged table is stored as a snapshot and recorded in a small index once
written, so readers (and the jobs' own state lookups) list and read the newest snapshot
plus the batch folders of the generations after it, not the whole history. Older batch
outputs stay where they are and are simply no longer listed or read.

* Case labels and activity counts are stateful streaming aggregations (output mode
  ``update``): each task pre-aggregates its rows before the state store, so a case with
  millions of events sends one row per task.
* Transition times are kept as exact per-pair sums. A case is kept in spans of time, whose
  first and last events are keyed state: rows after the last one only add pairs. A late event may land
  between two stored events and replace their pair, so the span that receives one is recomputed from its
  stored events, before and after the batch, and the difference stored. Stored events are
  spread over ``EVENT_BUCKETS`` folders, and a batch reads back only the
  folders of its late spans (none when it has none).
* Risk scores keep each case's first k events (a bounded prefix) and re-score a case only
  when its prefix changes while it is still open.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.functions import MICROS_PER_DAY
from tracelake.operators import log as L
from tracelake.operators.cases import DEFAULT_RULES, _label_expr
from tracelake.operators.ordering import TIME_ORDER, order_key
from tracelake.session import pinned
from tracelake.sources.tables import fine_event_log


def fine_event_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Raw fine-event Parquet files arriving in a landing folder, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Batch outputs merged into a snapshot after every this many batches.
COMPACT_EVERY = 16


def latest_per_key(keys: list[str]):
    """Merge rule: the row of the highest ``batch_id`` per key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        latest = F.max_by(F.struct(*values), F.col("batch_id"))
        return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return merge


def sum_per_key(keys: list[str]):
    """Merge rule: every other column summed per key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])

    return merge


def _read_or_none(source, path: str) -> DataFrame | None:
    """Reads Parquet at ``path`` with a session or a configured reader; None if nothing is there."""
    reader = source.read if isinstance(source, SparkSession) else source
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def _newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    index = _read_or_none(spark, f"{path}_snapshots/index")
    if index is None:
        return None
    if before is not None:
        index = index.where(F.col("upto") < F.lit(before))
    return index.agg(F.max("upto")).first()[0]


def read_merged(spark: SparkSession, path: str, merge, upto: int | None = None, snapshot_before: int | None = None):
    """The merged table of batch outputs under ``path`` up to batch ``upto`` (all if None).

    Starts from the newest snapshot older than ``snapshot_before`` (and not past ``upto``)
    and adds the batch outputs after it. Returns None when nothing is stored yet.
    """
    limit = snapshot_before if snapshot_before is not None else (upto + 1 if upto is not None else None)
    snap = _newest_snapshot(spark, path, limit)
    first_gen = 0 if snap is None else (snap + 1) // COMPACT_EVERY
    # A batch runs only after the snapshot of the batch before it is stored (a batch that
    # stopped before its snapshot is replayed first), so with no upper batch the newest
    # batches lie in the generation after the newest snapshot; one more is listed as margin.
    last_gen = upto // COMPACT_EVERY if upto is not None else first_gen + 1
    gens = ",".join(str(g) for g in range(first_gen, last_gen + 1))
    batches = _read_or_none(spark.read.option("basePath", path), f"{path}/gen={{{gens}}}") if gens else None
    if batches is not None:
        batches = batches.drop("gen")
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(f"{path}_snapshots/upto={snap}").withColumn("batch_id", F.lit(snap)))
    if batches is not None:
        if snap is not None:
            batches = batches.where(F.col("batch_id") > F.lit(snap))
        if upto is not None:
            batches = batches.where(F.col("batch_id") <= F.lit(upto))
        parts.append(batches)
    if not parts:
        return None
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra.select(*rows.columns))
    return merge(rows)


def batch_path(path: str, batch_id: int) -> str:
    """Folder of one batch's output."""
    return f"{path}/gen={batch_id // COMPACT_EVERY}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, merge) -> None:
    """Stores one batch's output; every ``COMPACT_EVERY`` batches also stores a snapshot.

    A snapshot is built from the previous snapshot and the batches after it, written in
    full, and only then added to the index, so a reader never sees half a snapshot. A
    replayed batch rewrites both its output and its snapshot.
    """
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))
    if (batch_id + 1) % COMPACT_EVERY == 0:
        spark = df.sparkSession
        merged = read_merged(spark, path, merge, upto=batch_id, snapshot_before=batch_id)
        merged.write.mode("overwrite").parquet(f"{path}_snapshots/upto={batch_id}")
        spark.createDataFrame([(batch_id,)], "upto long").write.mode("append").parquet(f"{path}_snapshots/index")


def _batch_writer(path: str, merge):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id, merge)

    return sink


def _latest(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The newest row per key of a table written batch by batch (up to batch ``upto``)."""
    return read_merged(spark, path, latest_per_key(keys), upto=upto)


# Case labels -----------------------------------------------------------------------------


def start_case_labels(events: DataFrame, out_dir: str, checkpoint: str, rules=None, **kw) -> StreamingQuery:
    """Keeps ``case_id, label, n_events`` current; a label only moves from open to collected to paid."""
    rules = rules or DEFAULT_RULES
    log = fine_event_log(events)
    flags = [F.bool_or(F.col("activity") == F.lit(a)).alias(f"_r{i}") for i, (a, _l) in enumerate(rules)]
    agg = log.groupBy("case_id").agg(*flags, F.count(F.lit(1)).alias("n_events"))
    out = agg.select(
        "case_id",
        _label_expr([F.col(f"_r{i}") for i in range(len(rules))], rules).alias("label"),
        F.col("n_events").cast("bigint"),
    )
    return _start(out, _batch_writer(f"{out_dir}/updates", latest_per_key(["case_id"])), checkpoint, mode="update", **kw)


def current_case_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, f"{out_dir}/updates", ["case_id"])


# Activity counts -------------------------------------------------------------------------


def start_activity_frequency(events: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keeps ``activity, n_events`` current."""
    counts = fine_event_log(events).groupBy("activity").agg(F.count(F.lit(1)).alias("n_events"))
    return _start(counts, _batch_writer(f"{out_dir}/updates", latest_per_key(["activity"])), checkpoint, mode="update", **kw)


def current_activity_frequency(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, f"{out_dir}/updates", ["activity"])


# Transition times ------------------------------------------------------------------------


PAIR_KEYS = ["activity", "next_activity"]

# Folders that the stored events of the transition job are spread over, by case and span.
EVENT_BUCKETS = 64

# A case is kept in spans of this many days; rows without a time form the last one.
SPAN_DAYS = 30
UNTIMED_SPAN = 2**31


def _part_bucket(part):
    return F.pmod(F.xxhash64(part), F.lit(EVENT_BUCKETS)).cast("int")


def _sum_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("micros").alias("n_timed"),
        F.sum(F.col("micros").cast("decimal(38,0)")).alias("micros"),
    )


def _raw_pair_sums(log: DataFrame) -> DataFrame:
    return _sum_pairs(L.directly_follows_pairs(log))


def _span_link_sums(ends: DataFrame) -> DataFrame:
    """Pairs between the last event of each span of a case and the first of its next one."""
    following = F.lead("first").over(Window.partitionBy("owner").orderBy("span"))
    links = ends.select("last", following.alias("next")).where("next IS NOT NULL")
    micros = F.unix_micros("next.ts") - F.unix_micros("last.ts")
    return _sum_pairs(links.select(F.col("last.activity").alias("activity"), F.col("next.activity").alias("next_activity"), micros.alias("micros")))


def _negated(sums: DataFrame) -> DataFrame:
    return sums.select(
        *PAIR_KEYS, (-F.col("n")).alias("n"), (-F.col("n_timed")).alias("n_timed"), (-F.col("micros")).alias("micros")
    )


def start_transition_times(events: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keeps exact per-pair sums current, late and out-of-order events included.

    A case is kept in parts, one for each span of ``SPAN_DAYS``, with the first and last event of each part as keyed
    state. New events that all come after the last one of their part only add pairs, so they read nothing stored. A part
    that receives an earlier row is recomputed from its own stored events, before and after the batch, and the
    difference stored: a late row reads its neighbours in time, however long its case is. The links from part to part follow from
    the keyed state alone.
    """

    events_dir = f"{out_dir}/events"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        span = F.coalesce(F.floor(F.unix_micros("ts") / (SPAN_DAYS * MICROS_PER_DAY)), F.lit(UNTIMED_SPAN)).cast("long")
        rows = fine_event_log(batch).select(F.col("case_id").alias("owner"), span.alias("span"), "activity", "ts", "seq")
        rows = rows.withColumn("case_id", F.concat_ws(":", "span", "owner"))  # what pairs are formed in
        # Stored as _cb=<bucket>/batch_id=<id>; a replayed batch overwrites only its own folders.
        rows.withColumn("_cb", _part_bucket(F.col("case_id"))).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("_cb", "batch_id").parquet(events_dir)
        stored_new = _read_or_none(spark.read.option("basePath", events_dir), f"{events_dir}/_cb=*/batch_id={batch_id}")
        new = rows.limit(0) if stored_new is None else stored_new.drop("_cb", "batch_id")
        row = F.struct(order_key(TIME_ORDER).alias("k"), "activity", "ts", "seq")
        parts = new.groupBy("case_id", "owner", "span").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
        ends = _latest(spark, f"{out_dir}/ends", ["case_id"], upto=batch_id - 1) if batch_id > 0 else None
        if ends is None:
            ends = parts.limit(0).withColumnsRenamed({"_first": "first", "_last": "last"})
        # Read once, as every step below goes back to them: the state of the cases at hand, and what the batch does to each part.
        known = pinned(ends.select("case_id", "owner", "span", "first", "last").join(new.select("owner").distinct(), "owner", "left_semi"))
        parts = parts.join(known.select("case_id", "first", "last"), "case_id", "left")
        parts = pinned(parts.withColumn("_late", F.coalesce(F.col("_first.k") <= F.col("last.k"), F.lit(False))))

        # In order: the previous last event followed by the new events.
        in_order = parts.where(~F.col("_late"))
        columns = ["case_id", "activity", "ts", "seq"]
        prev = in_order.where(F.col("last").isNotNull()).select("case_id", "last.activity", "last.ts", "last.seq")
        appended = new.join(in_order.select("case_id"), "case_id", "left_semi").select(columns).unionByName(prev)
        changes = _raw_pair_sums(appended)

        # Late rows: recompute those parts from their stored events, reading only the
        # folders that hold them (at most EVENT_BUCKETS values reach the driver).
        late = parts.where(F.col("_late")).select("case_id")
        buckets = sorted(r[0] for r in late.select(_part_bucket(F.col("case_id"))).distinct().collect())
        if buckets:
            paths = [f"{events_dir}/_cb={b}" for b in buckets]
            stored = spark.read.option("basePath", events_dir).parquet(*paths).join(late, "case_id", "left_semi")
            stored = pinned(stored.where(F.col("batch_id") <= batch_id).select(*columns, "batch_id"))
            before = _raw_pair_sums(stored.where(F.col("batch_id") < batch_id).select(columns))
            after = _raw_pair_sums(stored.select(columns))
            changes = changes.unionByName(after).unionByName(_negated(before))

        now = parts.select("case_id", "owner", "span", F.least("first", "_first").alias("first"), F.greatest("last", "_last").alias("last"))
        write_batch(now, f"{out_dir}/ends", batch_id, latest_per_key(["case_id"]))
        now = spark.read.schema(now.schema).parquet(batch_path(f"{out_dir}/ends", batch_id))
        known = known.select(now.columns)
        linked = known.join(now.select("case_id"), "case_id", "left_anti").unionByName(now)
        changes = changes.unionByName(_span_link_sums(linked)).unionByName(_negated(_span_link_sums(known)))

        delta = (
            changes.groupBy(*PAIR_KEYS)
            .agg(F.sum("n").alias("n"), F.sum("n_timed").alias("n_timed"), F.sum("micros").alias("micros"))
            .where((F.col("n") != 0) | (F.col("n_timed") != 0) | (F.col("micros") != 0))
        )
        write_batch(delta, f"{out_dir}/pair_deltas", batch_id, sum_per_key(PAIR_KEYS))

    return _start(events, sink, checkpoint, **kw)


def current_transition_times(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = read_merged(spark, f"{out_dir}/pair_deltas", sum_per_key(PAIR_KEYS))
    return sums.where(F.col("n") > 0).select(
        "activity",
        "next_activity",
        F.col("n").cast("bigint"),
        F.try_divide(F.col("micros").cast("double"), F.col("n_timed").cast("double") * F.lit(86_400_000_000.0)).alias(
            "avg_days"
        ),
    )


# Risk scores -----------------------------------------------------------------------------


def start_risk_scores(events: DataFrame, forest, out_dir: str, checkpoint: str, k: int = 2, rules=None, **kw) -> StreamingQuery:
    """Scores each open case once its first k events have arrived, and again whenever late rows change them.

    Per case only the first k events (by time, then recorded order) and the outcome flags
    are kept, so the state per case is bounded however long the case grows.
    """
    from tracelake.models import forest as RF
    from tracelake.operators.features import _counts_map

    rules = rules or DEFAULT_RULES

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = fine_event_log(batch)
        item = F.struct(order_key(TIME_ORDER).alias("k"), F.col("activity").alias("activity"), F.col("amount").alias("amount"))
        first_new = L.prefix_events(new, k, columns=["case_id", "activity", "amount", "ts", "seq"])
        new_prefix = first_new.groupBy("case_id").agg(F.collect_list(item).alias("_new"))
        flags = new.groupBy("case_id").agg(
            *[F.bool_or(F.col("activity") == F.lit(a)).alias(f"_n{i}") for i, (a, _l) in enumerate(rules)]
        )
        touched = new_prefix.join(flags, "case_id")
        # State as of the previous batch: a replayed batch must not see its own first attempt.
        state = _latest(spark, f"{out_dir}/state", ["case_id"], upto=batch_id - 1) if batch_id > 0 else None
        if state is not None:
            touched = touched.join(state, "case_id", "left")
        else:
            touched = touched.withColumn("prefix", F.lit(None).cast(new_prefix.schema["_new"].dataType))
            for i in range(len(rules)):
                touched = touched.withColumn(f"r{i}", F.lit(False))
        merged = F.slice(F.array_sort(F.concat(F.coalesce(F.col("prefix"), F.array()), F.col("_new"))), 1, k)
        upd = touched.select(
            "case_id",
            merged.alias("prefix"),
            F.col("prefix").alias("_old"),
            *[(F.coalesce(F.col(f"r{i}"), F.lit(False)) | F.col(f"_n{i}")).alias(f"r{i}") for i in range(len(rules))],
        )
        write_batch(upd.drop("_old"), f"{out_dir}/state", batch_id, latest_per_key(["case_id"]))
        stored = spark.read.parquet(batch_path(f"{out_dir}/state", batch_id))
        is_open = ~F.greatest(*[F.col(f"r{i}") for i in range(len(rules))]) if len(rules) > 1 else ~F.col("r0")
        changed = upd.where(
            (F.size("prefix") == k) & ((F.col("_old").isNull()) | (F.col("prefix") != F.col("_old")))
        ).select("case_id")
        ready = stored.join(changed, "case_id", "left_semi").where(is_open)
        feats = ready.select(
            "case_id",
            F.array_max(F.transform("prefix", lambda e: F.coalesce(e.getField("amount"), F.lit(0.0)))).alias("amount"),
            _counts_map(F.transform("prefix", lambda e: e.getField("activity"))).alias("counts"),
        )
        scored = RF.score_forest(forest, feats).select(
            "case_id", "probability", "prediction", F.lit(batch_id).cast("long").alias("scored_in_batch")
        )
        write_batch(scored, f"{out_dir}/scores", batch_id, latest_per_key(["case_id"]))

    return _start(events, sink, checkpoint, **kw)


def current_risk_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, f"{out_dir}/scores", ["case_id"])
