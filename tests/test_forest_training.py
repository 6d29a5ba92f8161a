"""Fitting the forest on more cases than it reads one by one: all of them count, as rows with a weight."""

from pyspark.sql import functions as F

from tracelake.models import forest as RF


def _cases(spark, n):
    """Cases made up for the test: those with a reminder or an amount from 50 on go to collection, and a few others do."""
    amount = F.col("id") % 100
    late = F.col("id") % 3 == 0
    counts = F.when(late, F.create_map(F.lit("Create"), F.lit(1), F.lit("Remind"), F.lit(1))).otherwise(F.create_map(F.lit("Create"), F.lit(2)))
    label = (late | (amount >= 50) | (F.col("id") % 97 == 0)).cast("int")
    return spark.range(n).select(F.col("id").cast("string").alias("case_id"), amount.cast("double").alias("amount"), counts.alias("counts"), label.alias("label"))


def test_merged_rows_stand_for_all_cases(spark):
    cases = _cases(spark, 20_000).cache()
    names = ["amount", "Create", "Remind"]
    merged = RF.merged_cases(cases, names, 20_000, 1_000).cache()
    assert merged.count() < 2_000
    found = {tuple(r["features"]) + (r["label"],): r["n"] for r in merged.groupBy("features", "label").agg(F.sum("weight").alias("n")).collect()}
    whole = RF.vectorize(cases, names).groupBy("features", "label").count().collect()
    assert {k: round(n, 6) for k, n in found.items()} == {tuple(r["features"]) + (float(r["label"]),): r["count"] for r in whole}


def test_forest_of_merged_cases_predicts_their_shares(spark):
    cases = _cases(spark, 20_000).cache()
    forest = RF.train_forest(cases, num_trees=20, max_depth=8, max_rows=1_000)
    scored = RF.score_forest(forest, cases)
    error = scored.select(F.avg(F.abs(F.col("probability") - F.col("label"))).alias("e")).first()["e"]
    assert error < 0.05
