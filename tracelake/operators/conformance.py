"""Token-based replay of cases on Petri nets, and log-level fitness.

Nets are given as three small tables: places (with initial and final tokens), transitions
(labelled by an activity) and arcs. In the nets handled here every activity labels at most
one transition, there are no silent transitions and arcs have weight 1. Replay then has a
closed form per place: walking the case's events in time order, the running token balance
(initial tokens plus produced minus consumed) would dip below zero exactly when a token is
missing, so the missing tokens are the depth of the deepest dip. A place's balance is a
prefix sum, computed by a window inside each case (or each ordered segment of a huge case)
and combined across segments by a small second pass.

Small nets are replayed together: an event is sorted into its case once, whatever the number of places, and
the places are columns of that one pass. Larger nets take a row for each event and place it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.ordering import DEFAULT_HOT_CASE_ROWS, TIME_ORDER, order_columns, segment_hot_rows, split_hot, with_segments

# Largest net (arcs) shipped to every task.
MAX_BROADCAST_ARCS = 1_000_000

# Nets with more places or labelled transitions than this, all taken together, are replayed place by place.
MAX_PLACE_COLUMNS = 100


def net_flows(places: DataFrame, transitions: DataFrame, arcs: DataFrame) -> DataFrame:
    """Per (net, activity, place): tokens consumed (``n_in``) and produced (``n_out``) when it fires."""
    t = transitions.where(F.col("activity").isNotNull()).select("net_id", "transition_id", "activity")
    a = arcs.select("net_id", "source", "target").distinct()
    ins = a.join(t.withColumnRenamed("transition_id", "target"), ["net_id", "target"]).select(
        "net_id", "activity", F.col("source").alias("place_id"), F.lit(1).alias("n_in"), F.lit(0).alias("n_out")
    )
    outs = a.join(t.withColumnRenamed("transition_id", "source"), ["net_id", "source"]).select(
        "net_id", "activity", F.col("target").alias("place_id"), F.lit(0).alias("n_in"), F.lit(1).alias("n_out")
    )
    flows = ins.unionByName(outs).groupBy("net_id", "activity", "place_id").agg(
        F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out")
    )
    return flows.join(places.select("net_id", "place_id", "initial_tokens", "final_tokens"), ["net_id", "place_id"])


def _empty_trace(places: DataFrame) -> DataFrame:
    """Per net, the counts of replaying no event: what every untouched place contributes."""
    init, fin = F.col("initial_tokens"), F.col("final_tokens")
    return places.groupBy("net_id").agg(
        F.sum(init).alias("_init"),
        F.sum(fin).alias("_final"),
        F.sum(F.greatest(fin - init, F.lit(0))).alias("_miss0"),
        F.sum(F.greatest(init - fin, F.lit(0))).alias("_rem0"),
    )


def by_activity(rows: list, code: dict[str, int], amount) -> Column:
    """What an event adds, by the code of its activity in ``_act``: ``amount`` summed over the flows of that activity."""
    per_code: dict[int, int] = {}
    for r in rows:
        per_code[code[r["activity"]]] = per_code.get(code[r["activity"]], 0) + amount(r)
    total = F.lit(0)
    for n in sorted({n for n in per_code.values() if n}):
        total = F.when(F.col("_act").isin([c for c, m in per_code.items() if m == n]), F.lit(n)).otherwise(total)
    return total


def activity_code(activities: list[str]) -> Column:
    """The place of an event's activity in the list, from 1; 0 if it is not there."""
    return F.coalesce(F.array_position(F.lit(activities), F.col("activity")), F.lit(0)).cast("short")


def _touched_in_columns(log: DataFrame, places: list, flows: list, labels: list, hot_case_rows: int) -> DataFrame:
    """One row per (net, case) with what the events of the case add to the counts of an empty trace."""
    activities = sorted({r["activity"] for r in labels})
    code = {a: i for i, a in enumerate(activities, 1)}
    nets = sorted({r["net_id"] for r in places if r["net_id"] is not None})
    tokens = {(r["net_id"], r["place_id"]): (r["initial_tokens"], r["final_tokens"]) for r in places}
    touched = sorted({(r["net_id"], r["place_id"]) for r in flows})

    def moved(rows: list, amount) -> Column:
        return by_activity(rows, code, amount)

    of_place = [[r for r in flows if (r["net_id"], r["place_id"]) == p] for p in touched]
    change = [moved(rows, lambda r: r["n_out"] - r["n_in"]) for rows in of_place]
    given = [moved(rows, lambda r: r["n_out"]) for rows in of_place]
    sums = {"_events": F.lit(1)} | {f"_change{i}": c for i, c in enumerate(change)}
    for i, net in enumerate(nets):
        own = [r for r in flows if r["net_id"] == net]
        sums[f"_consumed{i}"] = moved(own, lambda r: r["n_in"])
        sums[f"_produced{i}"] = moved(own, lambda r: r["n_out"])
        sums[f"_known{i}"] = moved([r for r in labels if r["net_id"] == net], lambda r: 1)
    lows = [f"_low{i}" for i in range(len(touched))]

    def replayed(events: DataFrame, part: list[str]) -> DataFrame:
        # Sorted while the rows are narrow; the window over them then needs no sort of its own.
        ordered = events.repartition(*part).sortWithinPartitions(*part, *order_columns(TIME_ORDER))
        w = Window.partitionBy(*part).orderBy(*order_columns(TIME_ORDER)).rowsBetween(Window.unboundedPreceding, 0)
        steps = ordered.select(*part, "_act", *[F.sum(c).over(w).alias(low) for c, low in zip(change, lows)])
        return steps.groupBy(*part).agg(
            *[F.min(F.col(low) - g).alias(low) for low, g in zip(lows, given)], *[F.sum(c).alias(name) for name, c in sums.items()]
        )

    cold, hot_rows, _n_hot, n_hot_rows = split_hot(log.select("case_id", activity_code(activities).alias("_act"), "ts", "seq"), hot_case_rows)
    cases = replayed(cold, ["case_id"])
    if hot_rows is not None:
        # Chain segments in order: a segment's dips count from the balance its predecessors left.
        seg = replayed(segment_hot_rows(hot_rows, n_hot_rows, hot_case_rows, TIME_ORDER), ["case_id", "_seg"])
        ws = Window.partitionBy("case_id").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
        moved_before = [F.coalesce(F.sum(f"_change{i}").over(ws), F.lit(0)) for i in range(len(touched))]
        seg = seg.select("case_id", *sums, *[(F.col(low) + m).alias(low) for low, m in zip(lows, moved_before)])
        cases = cases.unionByName(seg.groupBy("case_id").agg(*[F.min(low).alias(low) for low in lows], *[F.sum(c).alias(c) for c in sums]))

    def of_net(i: int, net: str) -> Column:
        missing = remaining = F.lit(0).cast("bigint")
        for j, place in enumerate(touched):
            if place[0] == net:
                init, fin = (F.lit(n).cast("int") for n in tokens[place])
                more_missing, more_remaining = _place_counts(init, fin, F.col(f"_change{j}"), F.col(lows[j]))
                missing, remaining = missing + more_missing, remaining + more_remaining
        return F.struct(
            F.lit(net).alias("net_id"), F.col(f"_consumed{i}").alias("_consumed"), F.col(f"_produced{i}").alias("_produced"),
            missing.alias("_dmiss"), remaining.alias("_drem"), F.col(f"_known{i}").alias("_known"),
        )

    return cases.select("case_id", "_events", F.inline(F.array(*[of_net(i, net) for i, net in enumerate(nets)])))


def _place_counts(init: Column, fin: Column, total: Column, low: Column) -> tuple[Column, Column]:
    """Missing and remaining tokens of a place beyond those of an empty trace."""
    dip = F.greatest(F.lit(0), -(init + low))
    end_tokens = init + total + dip
    return (
        dip + F.greatest(fin - end_tokens, F.lit(0)) - F.greatest(fin - init, F.lit(0)),
        F.greatest(end_tokens - fin, F.lit(0)) - F.greatest(init - fin, F.lit(0)),
    )


def _few_rows(df: DataFrame) -> list | None:
    """The rows of a small table; None if it has more than ``MAX_PLACE_COLUMNS``."""
    rows = df.limit(MAX_PLACE_COLUMNS + 1).collect()
    return rows if len(rows) <= MAX_PLACE_COLUMNS else None


def small_nets(places: DataFrame, transitions: DataFrame) -> tuple[list, list] | None:
    """The places and labels of nets that can be replayed with a column for each place; None for others."""
    listed = _few_rows(places.select("net_id", "place_id", "initial_tokens", "final_tokens"))
    labels = _few_rows(transitions.where("activity IS NOT NULL AND net_id IS NOT NULL").select("net_id", "activity").distinct())
    # Places that are listed twice or start below zero are left to the general way.
    plain = listed and labels and len({r[:2] for r in listed}) == len(listed) and all((r["initial_tokens"] or 0) >= 0 for r in listed)
    return (listed, labels) if plain and any(r["net_id"] is not None for r in listed) else None


def token_replay(
    log: DataFrame,
    places: DataFrame,
    transitions: DataFrame,
    arcs: DataFrame,
    hot_case_rows: int = DEFAULT_HOT_CASE_ROWS,
) -> DataFrame:
    """One row per (net, case): produced, consumed, missing and remaining tokens, unknown events, fitness.

    Activities labelling no transition of a net are skipped there and counted in
    ``n_unknown``. ``is_fit`` means no token was missing or left over.
    """
    small = small_nets(places, transitions)
    if small:
        listed, labels = small
        full = _touched_in_columns(log, listed, net_flows(places, transitions, arcs).collect(), labels, hot_case_rows)
    else:
        full = _touched_by_place(log, places, transitions, arcs, hot_case_rows)
    full = full.join(F.broadcast(_empty_trace(places)), "net_id", "inner")
    z = F.lit(0)
    produced = F.col("_init") + F.coalesce(F.col("_produced"), z)
    consumed = F.col("_final") + F.coalesce(F.col("_consumed"), z)
    missing = F.col("_miss0") + F.coalesce(F.col("_dmiss"), z)
    remaining = F.col("_rem0") + F.coalesce(F.col("_drem"), z)
    out = full.select(
        "net_id",
        "case_id",
        produced.cast("bigint").alias("produced"),
        consumed.cast("bigint").alias("consumed"),
        missing.cast("bigint").alias("missing"),
        remaining.cast("bigint").alias("remaining"),
        (F.col("_events") - F.coalesce(F.col("_known"), z)).cast("bigint").alias("n_unknown"),
    )
    fitness = F.lit(0.5) * (F.lit(1.0) - F.try_divide(F.col("missing"), F.col("consumed"))) + F.lit(0.5) * (
        F.lit(1.0) - F.try_divide(F.col("remaining"), F.col("produced"))
    )
    return out.withColumn("fitness", fitness).withColumn(
        "is_fit", (F.col("missing") == 0) & (F.col("remaining") == 0)
    )

def _touched_by_place(log: DataFrame, places: DataFrame, transitions: DataFrame, arcs: DataFrame, hot_case_rows: int) -> DataFrame:
    """As :func:`_touched_in_columns`, with a row for each event and place it touches: for nets of any size."""
    flows = net_flows(places, transitions, arcs)
    n_flows = flows.count()
    flows_b = F.broadcast(flows) if n_flows <= MAX_BROADCAST_ARCS else flows
    labels = transitions.where(F.col("activity").isNotNull()).select("net_id", "activity").distinct()
    net_ids = [r["net_id"] for r in places.select("net_id").distinct().orderBy("net_id").collect()]

    events, split = with_segments(log.select("case_id", "activity", "ts", "seq"), TIME_ORDER, hot_case_rows)
    part = ["case_id", "_seg"] if split else ["case_id"]

    steps = events.join(flows_b, "activity", "inner")
    w = Window.partitionBy(*part, "net_id", "place_id").orderBy(*order_columns(TIME_ORDER))
    delta = F.col("n_out") - F.col("n_in")
    before = F.coalesce(F.sum(delta).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = steps.withColumn("_pre", before - F.col("n_in"))
    seg = steps.groupBy(*part, "net_id", "place_id", "initial_tokens", "final_tokens").agg(
        F.sum(delta).alias("_total"),
        F.min("_pre").alias("_minpre"),
        F.sum("n_in").alias("_consumed"),
        F.sum("n_out").alias("_produced"),
    )
    if split:
        # Chain segments in order: a segment's dips count from the balance its predecessors left.
        ws = Window.partitionBy("case_id", "net_id", "place_id").orderBy("_seg")
        offset = F.coalesce(F.sum("_total").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        seg = seg.withColumn("_minpre", F.col("_minpre") + offset)
        seg = seg.groupBy("case_id", "net_id", "place_id", "initial_tokens", "final_tokens").agg(
            F.sum("_total").alias("_total"),
            F.min("_minpre").alias("_minpre"),
            F.sum("_consumed").alias("_consumed"),
            F.sum("_produced").alias("_produced"),
        )
    missing, remaining = _place_counts(F.col("initial_tokens"), F.col("final_tokens"), F.col("_total"), F.col("_minpre"))
    per_place = seg.select("case_id", "net_id", "_consumed", "_produced", missing.alias("_dmiss"), remaining.alias("_drem"))
    touched = per_place.groupBy("case_id", "net_id").agg(
        F.sum("_consumed").alias("_consumed"),
        F.sum("_produced").alias("_produced"),
        F.sum("_dmiss").alias("_dmiss"),
        F.sum("_drem").alias("_drem"),
    )

    known = events.join(F.broadcast(labels), "activity", "inner").groupBy("case_id", "net_id").agg(
        F.count(F.lit(1)).alias("_known")
    )
    per_case = events.groupBy("case_id").agg(F.count(F.lit(1)).alias("_events"))
    grid = per_case.select("case_id", "_events", F.explode(F.array(*[F.lit(n) for n in net_ids])).alias("net_id"))
    return grid.join(touched, ["case_id", "net_id"], "left").join(known, ["case_id", "net_id"], "left")


def log_fitness(replayed: DataFrame) -> DataFrame:
    """Per net: token-based fitness over all cases and the percentage of perfectly fitting cases."""
    agg = replayed.groupBy("net_id").agg(
        F.sum("missing").alias("_m"),
        F.sum("consumed").alias("_c"),
        F.sum("remaining").alias("_r"),
        F.sum("produced").alias("_p"),
        F.avg(F.col("is_fit").cast("double")).alias("_fit"),
        F.count(F.lit(1)).alias("n_cases"),
    )
    fitness = F.lit(0.5) * (F.lit(1.0) - F.try_divide(F.col("_m"), F.col("_c"))) + F.lit(0.5) * (
        F.lit(1.0) - F.try_divide(F.col("_r"), F.col("_p"))
    )
    return agg.select(
        "net_id",
        fitness.alias("log_fitness"),
        (F.col("_fit") * F.lit(100.0)).alias("perc_fit_traces"),
        F.col("n_cases").cast("bigint"),
    )
