"""Where cases leave a Petri net: the events that find no token, and the cases that stop short of the end.

Replay gives a missing token whenever an event needs it, so an event lacks one exactly when the balance of an input place falls
below zero and below every earlier balance. That is a running minimum along the case. A
long case is cut into segments by position; each takes over the balance and the lowest point of those before it.

Small nets are replayed together, with a column for each place, so an event is exchanged and sorted once. Huge cases and
large nets take a row for each event and place it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.conformance import MAX_BROADCAST_ARCS, activity_code, by_activity, net_flows, small_nets
from tracelake.operators.ordering import DEFAULT_HOT_CASE_ROWS, TIME_ORDER, order_columns, sequence_events, split_hot
from tracelake.session import pinned

REPORT = "net_id string, activity string, in_net boolean, n_events long, n_deviating long, n_cases long"


def _token_steps(events: DataFrame, flows: DataFrame, segment_rows: int) -> DataFrame:
    """Every touch of a place by an event, with ``low``, the balance as the event takes its tokens, and the
    lowest such balance before it in its case."""
    place = ["case_id", "_segment", "net_id", "place_id"]
    so_far = Window.partitionBy(*place).orderBy("event_position")
    change = F.col("n_out") - F.col("n_in")
    steps = events.join(flows, "activity").repartition("case_id", "_segment")
    steps = steps.withColumn("low", F.col("initial_tokens") + F.sum(change).over(so_far) - F.col("n_out"))
    steps = steps.withColumn("lowest_before", F.min("low").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))

    long_cases = events.where(F.col("event_position") == segment_rows + 1).select("case_id")
    if long_cases.isEmpty():
        return steps
    # A row for each segment of a long case and place: few beside the events themselves.
    ends = steps.join(F.broadcast(long_cases), "case_id").groupBy(*place, "initial_tokens").agg(F.sum(change).alias("change"), F.min("low").alias("low"))
    before = Window.partitionBy("case_id", "net_id", "place_id").orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    ends = pinned(ends.withColumn("moved", F.coalesce(F.sum("change").over(before), F.lit(0))))
    carried = ends.select(*place, "moved", F.min(F.col("low") + F.col("moved")).over(before).alias("carried_low"))
    steps = steps.join(F.broadcast(carried), place, "left").fillna(0, ["moved"])
    steps = steps.withColumns({c: F.col(c) + F.col("moved") for c in ("low", "lowest_before")})
    return steps.withColumn("lowest_before", F.least("lowest_before", "carried_low"))


def replay_deviations(
    log: DataFrame, places: DataFrame, transitions: DataFrame, arcs: DataFrame,
    hot_case_rows: int = DEFAULT_HOT_CASE_ROWS, segment_rows: int = DEFAULT_HOT_CASE_ROWS,
) -> DataFrame:
    """Per net and activity: its events, those that deviate, and the cases with one that does.

    An event deviates when the net has no transition for its activity (``in_net`` false) or when an input place lacks a token as it
    happens. A row with a null ``activity`` stands for the end of the cases: it counts those that leave a place with
    fewer tokens than its final ones. Activities of a net that never happen have a row of zeros.
    """
    small = small_nets(places, transitions)
    if small is None:
        return _deviations_by_place(log, places, transitions, arcs, hot_case_rows, segment_rows)
    cold, hot_rows, _n_hot, _n_hot_rows = split_hot(log.select("case_id", "activity", "ts", "seq"), hot_case_rows)
    found = _deviations_in_columns(cold, *small, net_flows(places, transitions, arcs).collect())
    if hot_rows is not None:
        found = found.union(_deviations_by_place(hot_rows, places, transitions, arcs, hot_case_rows, segment_rows))
    # Every figure counts events or cases, and a case is in one of the two parts.
    return found.groupBy("net_id", "activity", "in_net").agg(*[F.sum(c).alias(c) for c in ("n_events", "n_deviating", "n_cases")])


def _deviations_in_columns(log: DataFrame, places: list, labels: list, flows: list) -> DataFrame:
    """The report for nets with few places, in one ordered pass over the events."""
    activities = sorted({r["activity"] for r in labels})
    code = {a: i for i, a in enumerate(activities, 1)}
    with_places = {r["net_id"] for r in places}
    nets = sorted(with_places | {r["net_id"] for r in labels})
    of_place = [[f for f in flows if (f["net_id"], f["place_id"]) == (p["net_id"], p["place_id"])] for p in places]
    change = [by_activity(rows, code, lambda r: r["n_out"] - r["n_in"]) for rows in of_place]
    given = [by_activity(rows, code, lambda r: r["n_out"]) for rows in of_place]
    taken = [by_activity(rows, code, lambda r: r["n_in"]) for rows in of_place]

    # Sorted while the rows are narrow; the windows over them then need no sort of their own.
    act = activity_code(activities)
    events = log.select("case_id", act.alias("_act"), F.when(act == 0, F.col("activity")).alias("_other"), "ts", "seq")
    events = events.repartition("case_id").sortWithinPartitions("case_id", *order_columns(TIME_ORDER))
    in_case = Window.partitionBy("case_id").orderBy(*order_columns(TIME_ORDER))
    so_far, before = (in_case.rowsBetween(Window.unboundedPreceding, n) for n in (0, -1))
    low = [(F.lit(p["initial_tokens"]) + F.sum(c).over(so_far) - g).alias(f"_low{i}") for i, (p, c, g) in enumerate(zip(places, change, given))]
    steps = events.select("*", F.lead("_act").over(in_case).isNull().alias("_last"), *low)
    steps = steps.select("*", *[F.min(f"_low{i}").over(before).alias(f"_before{i}") for i in range(len(places))])

    def any_place(net: str, holds) -> Column:
        found = F.lit(False)
        for i, p in enumerate(places):
            if p["net_id"] == net:
                found = found | F.coalesce(holds(i, p), F.lit(False))
        return found

    def lacks(i: int, _place) -> Column:
        return (taken[i] > 0) & (F.col(f"_low{i}") < F.least(F.lit(0), f"_before{i}"))

    def stops_short(i: int, place) -> Column:
        lowest = F.least(F.lit(0), f"_low{i}", f"_before{i}")
        return F.col(f"_low{i}") + given[i] - lowest < F.lit(place["final_tokens"])

    late = [F.count_if(any_place(net, lacks)).alias(f"_late{j}") for j, net in enumerate(nets)]
    short = [F.count_if(F.col("_last") & any_place(net, stops_short)).alias(f"_short{j}") for j, net in enumerate(nets)]
    per_case = steps.groupBy("case_id", "_act", "_other").agg(F.count("*").alias("_n"), F.count_if("_last").alias("_lasts"), *late, *short)
    sums = ["_n", "_lasts", *[f"_{name}{j}" for name in ("late", "short") for j in range(len(nets))]]
    late_cases = [F.count_if(F.col(f"_late{j}") > 0).alias(f"_late_cases{j}") for j in range(len(nets))]
    totals = per_case.groupBy("_act", "_other").agg(F.count("*").alias("_cases"), *[F.sum(c).alias(c) for c in sums], *late_cases)

    def row(*values) -> Column:
        return F.struct(*[v.cast(t).alias(n) for v, (n, t) in zip(values, (f.split() for f in REPORT.split(", ")))])

    rows = []
    activity = F.coalesce("_other", F.try_element_at(F.lit(activities), F.nullif(F.col("_act").cast("int"), F.lit(0))))
    for j, net in enumerate(nets):
        known = F.col("_act").isin([code[r["activity"]] for r in labels if r["net_id"] == net])
        count = lambda deviating, everything: F.when(known, F.col(deviating)).otherwise(F.col(everything))
        rows.append(row(F.lit(net), activity, known, F.col("_n"), count(f"_late{j}", "_n"), count(f"_late_cases{j}", "_cases")))
        if net in with_places:
            rows.append(row(F.lit(net), F.lit(None), F.lit(True), F.col("_lasts"), F.col(f"_short{j}"), F.col(f"_short{j}")))
    silent = [(r["net_id"], r["activity"], True, 0, 0, 0) for r in labels] + [(net, None, True, 0, 0, 0) for net in sorted(with_places)]
    return totals.select(F.inline(F.array(*rows))).union(log.sparkSession.createDataFrame(silent, REPORT))


def _deviations_by_place(
    log: DataFrame, places: DataFrame, transitions: DataFrame, arcs: DataFrame, hot_case_rows: int, segment_rows: int
) -> DataFrame:
    """The report for nets and cases of any size."""
    flows = net_flows(places, transitions, arcs)
    flows = F.broadcast(flows) if flows.count() <= MAX_BROADCAST_ARCS else flows
    nets = sorted(r.net_id for r in places.select("net_id").union(transitions.select("net_id")).distinct().collect())

    placed = sequence_events(log.select("case_id", "activity", "ts", "seq"), TIME_ORDER, hot_case_rows)
    segment = F.floor((F.col("event_position") - 1) / segment_rows)
    events = pinned(placed.select("case_id", "activity", "event_position", segment.alias("_segment")))
    steps = _token_steps(events, flows, segment_rows)

    lacks = (F.col("n_in") > 0) & (F.col("low") < F.least(F.lit(0), "lowest_before"))  # a null plays no part
    late = steps.where(lacks).select("net_id", "activity", "case_id", "event_position").distinct()
    late = late.groupBy("net_id", "activity", "case_id").agg(F.count("*").alias("n"))
    late = late.groupBy("net_id", "activity").agg(F.sum("n").alias("n_late"), F.count("*").alias("n_late_cases"))

    seen = events.groupBy("activity", "case_id").agg(F.count("*").alias("n")).groupBy("activity").agg(F.sum("n").alias("n_events"), F.count("*").alias("n_all_cases"))
    labels = transitions.where("activity IS NOT NULL").select("net_id", "activity", F.lit(True).alias("in_net")).distinct()
    rows = seen.withColumn("net_id", F.explode(F.lit(nets))).join(labels, ["net_id", "activity"], "full").join(late, ["net_id", "activity"], "left")
    known = F.col("in_net").isNotNull()
    count = lambda name, deviating, everything: F.coalesce(F.when(known, F.col(deviating)).otherwise(F.col(everything)), F.lit(0)).alias(name)
    activities = rows.select(
        "net_id", "activity", known.alias("in_net"), F.coalesce("n_events", F.lit(0)).alias("n_events"),
        count("n_deviating", "n_late", "n_events"), count("n_cases", "n_late_cases", "n_all_cases"),
    )
    n_cases = events.where("event_position = 1").count()
    ends = _unfinished(steps, places, n_cases)
    return activities.union(ends.select("net_id", F.lit(None).cast("string"), F.lit(True), F.lit(n_cases).cast("long"), "n", "n"))


def _unfinished(steps: DataFrame, places: DataFrame, n_cases: int) -> DataFrame:
    """Per net, the number of cases that leave a place with fewer tokens than its final ones.

    Places that a case never touches keep their initial tokens, so they are only counted.
    """
    wanting = places.groupBy("net_id").agg(F.count_if(F.col("final_tokens") > F.col("initial_tokens")).alias("wanting"))
    tokens = F.col("initial_tokens") + F.sum(F.col("n_out") - F.col("n_in")) + F.greatest(F.lit(0), -F.min("low"))
    left = steps.groupBy("case_id", "net_id", "place_id", "initial_tokens", "final_tokens").agg(tokens.alias("tokens"))
    per_case = left.groupBy("case_id", "net_id").agg(
        F.max(F.col("tokens") < F.col("final_tokens")).alias("short"), F.count_if(F.col("final_tokens") > F.col("initial_tokens")).alias("touched")
    )
    per_case = per_case.join(F.broadcast(wanting), "net_id")  # one row for each net
    found = per_case.groupBy("net_id").agg(F.count_if(F.col("short") | (F.col("touched") < F.col("wanting"))).alias("short"), F.count("*").alias("active"))
    idle = F.when(F.col("wanting") > 0, n_cases - F.coalesce("active", F.lit(0))).otherwise(0)
    return wanting.join(found, "net_id", "left").select("net_id", (F.coalesce("short", F.lit(0)) + idle).alias("n"))
