"""Jobs over stored risk scores (``case_scores``) and the outcomes observed in the fine log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import cases as C
from tracelake.operators import metrics as M
from tracelake.sources.tables import read_fine_log, read_named


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.current_scores(read_named(spark, data_dir, "case_scores"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = C.label_cases(read_fine_log(spark, data_dir))
    return M.scored_cases(_current(spark, data_dir), labels)


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(_scored(spark, data_dir))


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir).where("probability IS NOT NULL")
    return M.recommend_actions(cur).select("model", "case_id", "probability", "tier", "action")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.compare_models(_scored(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unpivot_metrics(M.compare_models(_scored(spark, data_dir)))
