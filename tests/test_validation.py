"""The report of broken rows tells rows apart exactly without moving them whole."""

from tracelake.sources.tables import validate_fine_events

SCHEMA = "event_id long, case_id string, activity string, event_time timestamp, amount string, note string"


def test_rows_with_nulls_in_other_places_are_no_repeats(spark):
    # Made-up rows: the last one repeats the first, the others differ in where their nulls are.
    rows = [(1, "a", None, None, None, None), (1, None, "a", None, None, None), (1, None, None, None, "a", None), (1, None, None, None, None, "a"), (1, "a", None, None, None, None)]
    found = {r["check"]: r["n_rows"] for r in validate_fine_events(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["total_rows"] == 5 and found["repeated_rows"] == 1


def test_only_hashes_of_the_rows_are_exchanged(spark):
    df = spark.createDataFrame([(1, "a", "b", None, None, "a long note")], SCHEMA)
    plan = validate_fine_events(df)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("note" in line or "struct" in line for line in exchanges)
