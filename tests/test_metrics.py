"""Metrics and actions on a scored table whose results are worked out by hand."""

from fractions import Fraction

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tracelake.operators import metrics as M

SCORED = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.5), (0, 0.5), (0, 0.3), (1, 0.2), (0, 0.1), (0, 0.05), (0, 0.0)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", f"c{i}", y, p, int(p >= 0.5)) for i, (y, p) in enumerate(SCORED)]
    return spark.createDataFrame(rows, "model string, case_id string, label int, probability double, prediction int")


def test_report(scored):
    rows = {r["row"]: r for r in M.classification_report(scored).collect()}
    assert rows["accuracy"]["f1"] == pytest.approx(0.7)
    assert (rows["1"]["precision"], rows["1"]["recall"], rows["1"]["f1"]) == pytest.approx((3 / 5, 3 / 4, 2 / 3))
    assert (rows["0"]["precision"], rows["0"]["recall"], rows["0"]["f1"]) == pytest.approx((4 / 5, 2 / 3, 8 / 11))
    assert rows["1"]["support"] == 4 and rows["0"]["support"] == 6


def test_auc_exact(scored, spark):
    r = M.roc_auc(scored).first()
    assert r["auc"] == pytest.approx(float(Fraction(19, 24)))
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
    assert r["auc"] == pytest.approx(ev.evaluate(scored.selectExpr("probability", "cast(label as double) label")))


def test_auc_null_for_one_class(spark):
    one = spark.createDataFrame([("m", "a", 1, 0.3, 0)], "model string, case_id string, label int, probability double, prediction int")
    assert M.roc_auc(one).first()["auc"] is None


def test_tiers(scored):
    tiers = [r["tier"] for r in M.recommend_actions(scored).collect()]
    assert (tiers.count("red"), tiers.count("yellow"), tiers.count("green")) == (3, 2, 5)


def test_current_scores_latest_wins(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [(1, "m", "a", 0.1, t), (2, "m", "a", 0.9, t), (3, "m", "b", None, t + dt.timedelta(1)), (4, "m", "b", 0.4, t)]
    df = spark.createDataFrame(rows, "score_id long, model string, case_id string, probability double, scored_at timestamp")
    got = {r["case_id"]: (r["probability"], r["score_id"]) for r in M.current_scores(df).collect()}
    assert got == {"a": (0.9, 2), "b": (None, 3)}


def test_unpivot(scored):
    long = M.unpivot_metrics(M.compare_models(scored)).collect()
    assert sorted(r["metric"] for r in long) == sorted(["Accuracy", "Precision", "Recall", "F1-Score", "AUC"])
