"""Jobs that train, score, store and explain the outcome models on the fine log.

Training the forest is the expensive step, so a job that only needs the fitted forest
reuses the one fitted for the same events earlier in the same session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.models import backtest as BT
from tracelake.models import explain as EX
from tracelake.models import forest as RF
from tracelake.models import sequence as SQ
from tracelake.models import worklist as WL
from tracelake.operators import cases as C
from tracelake.operators import features as FT
from tracelake.operators import metrics as M
from tracelake.operators import sampling as S
from tracelake.session import materialize, output_dir
from tracelake.sources.tables import fingerprint, read_fine_log, read_named

_FITTED: dict[tuple[str, str], tuple] = {}


def split_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Forest features with the stratified split: ``(train, test, all)`` rows."""
    feats = materialize(FT.forest_features(read_fine_log(spark, data_dir), k=2))
    split = S.stratified_split(feats.select("case_id", "label"), test_size=0.2, seed=42)
    both = materialize(feats.join(split.select("case_id", "split"), "case_id", "inner"))
    return both.where(F.col("split") == "train"), both.where(F.col("split") == "test"), both


def fitted_forest(spark: SparkSession, data_dir: str):
    """``(forest, train, test)`` for a data folder, fitted once per session and state of its events."""
    key = (spark.sparkContext.applicationId, fingerprint(read_fine_log(spark, data_dir)))
    if key not in _FITTED:
        train, test, _both = split_features(spark, data_dir)
        forest = RF.train_forest(train)
        _FITTED[key] = (forest, train, test)
    return _FITTED[key]


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cases scored with the forest's probability of collection."""
    forest, _train, test = fitted_forest(spark, data_dir)
    scored = RF.score_forest(forest, test)
    return scored.select("case_id", F.col("label").cast("int"), "probability", F.col("prediction").cast("int"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    forest, _train, _test = fitted_forest(spark, data_dir)
    return RF.feature_importance(forest, spark)


def model_save_reload(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Scores the test cases before and after a store-and-load round trip of the forest."""
    forest, _train, test = fitted_forest(spark, data_dir)
    path = path or output_dir(spark, "forest_model")
    RF.save_forest(forest, spark, path)
    reloaded = RF.load_forest(spark, path)
    before = RF.score_forest(forest, test).select("case_id", F.col("probability").alias("probability_before"))
    after = RF.score_forest(reloaded, test).select("case_id", F.col("probability").alias("probability_after"))
    return before.join(after, "case_id", "inner")


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    forest, _train, _test = fitted_forest(spark, data_dir)
    return RF.score_scenarios(forest, read_named(spark, data_dir, "scenarios"))


def scenario_risk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if submissions scored by the forest, with the risk tier and the recommended action."""
    scored = score_scenarios(spark, data_dir)
    return M.recommend_actions(scored).select("scenario_id", "probability", "prediction", "tier", "action")


def _sequence_data(spark: SparkSession, data_dir: str, padded: bool):
    log = read_fine_log(spark, data_dir)
    if padded:
        rows, vocab = FT.padded_sequences(log, k=5)
    else:
        rows, vocab = FT.lstm_sequences(log, k=5)
    rows = materialize(rows)
    split = S.random_split(rows.select("case_id", "label"), train_size=0.8, seed=42)
    both = materialize(rows.join(split.select("case_id", "split"), "case_id", "inner"))
    return both, vocab


def _pos_weight(rows: DataFrame) -> float | None:
    r = C.class_weight(rows).first()
    return r["pos_weight"]


_FITTED_SEQ: dict[tuple[str, str, bool], tuple] = {}


def fitted_sequence_model(spark: SparkSession, data_dir: str, padded: bool = False):
    """``(model, test rows, vocabulary)``: weighted on prefixes of cases longer than 5, or unweighted on padded ones."""
    key = (spark.sparkContext.applicationId, fingerprint(read_fine_log(spark, data_dir)), padded)
    if key not in _FITTED_SEQ:
        both, vocab = _sequence_data(spark, data_dir, padded)
        train = both.where(F.col("split") == "train")
        test = both.where(F.col("split") == "test")
        weight = None if padded else _pos_weight(both)
        vocab_size = vocab.count() + 1
        model = SQ.train_sequence_model(train.select("case_id", "act_ids", "label"), vocab_size, k=5, pos_weight=weight)
        _FITTED_SEQ[key] = (model, test, vocab)
    return _FITTED_SEQ[key]


def lstm_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cases scored by the class-weighted sequence model."""
    model, test, _vocab = fitted_sequence_model(spark, data_dir, padded=False)
    scored = SQ.score_sequences(model, test.select("case_id", "act_ids", "label"))
    return scored.select("case_id", F.col("label").cast("int"), "probability", "prediction")


def naive_lstm_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cases scored by the unweighted model trained on padded prefixes of all completed cases."""
    model, test, _vocab = fitted_sequence_model(spark, data_dir, padded=True)
    scored = SQ.score_sequences(model, test.select("case_id", "act_ids", "label"))
    return scored.select("case_id", F.col("label").cast("int"), "probability", "prediction")


def training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean batch loss of every training epoch of the weighted sequence model."""
    model, _test, _vocab = fitted_sequence_model(spark, data_dir, padded=False)
    return SQ.training_loss_table(spark, model)


def _stored_forest_path(spark: SparkSession, data_dir: str) -> str:
    """Where the forest of this folder's events is stored, in a place that no other forest shares."""
    forest, _train, _test = fitted_forest(spark, data_dir)
    key = (spark.sparkContext.applicationId, fingerprint(read_fine_log(spark, data_dir)), "path")
    if key not in _FITTED:
        path = output_dir(spark, f"forest_for_attributions/{uuid.uuid4().hex}")
        RF.save_forest(forest, spark, path)
        _FITTED[key] = (path,)
    return _FITTED[key][0]


def shap_values(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Tree Shapley attributions for ``min(n, test rows)`` randomly drawn held-out cases."""
    forest, _train, test = fitted_forest(spark, data_dir)
    sample = S.sample_rows(test.select("case_id", "amount", "counts"), "case_id", n=n, seed=seed, purpose="explain")
    vec = RF.feature_array(forest.features, F.col("amount"), lambda a: F.col("counts").getItem(a))
    rows = sample.select("case_id", vec.alias("vec"))
    path = _stored_forest_path(spark, data_dir)
    return EX.shap_values(spark, f"{path}/model", rows, forest.features)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features by mean absolute attribution, with the direction of their effect."""
    return EX.shap_summary(shap_values(spark, data_dir))


def open_case_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every open fine with its risk of collection, the recommended action and the reasons for the risk."""
    forest, _train, _test = fitted_forest(spark, data_dir)
    cases = FT.open_case_features(read_fine_log(spark, data_dir), k=2)
    return WL.worklist(forest, f"{_stored_forest_path(spark, data_dir)}/model", cases)


def forest_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a forest fitted on fines that had ended ranks those of the following year, for every year."""
    log = read_fine_log(spark, data_dir)
    return BT.yearly_backtest(FT.forest_features(log, k=2), log)
