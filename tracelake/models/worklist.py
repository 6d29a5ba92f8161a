"""A worklist of open cases: the risk of each, what to do about it, and why the model sees it."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.models.explain import shap_values
from tracelake.models.forest import Forest, class1_probability, feature_array
from tracelake.operators.metrics import recommend_actions
from tracelake.session import pinned

MAX_REASONS = 3


def worklist(forest: Forest, model_path: str, cases: DataFrame, max_reasons: int = MAX_REASONS) -> DataFrame:
    """``case_id, amount, probability, tier, action, reasons`` for rows of ``case_id, amount, counts``.

    ``reasons`` are the features that raise the risk most, strongest first and ties by name; none if nothing
    raises it. Early cases look much alike, so each distinct row of features is scored and explained once and then joined back: cases
    with equal features get equal answers, and the costly walk through the trees grows with the variety of cases, not their number.
    """
    spark = cases.sparkSession
    inputs = feature_array(forest.features, F.col("amount"), lambda a: F.col("counts").getItem(a))
    cases = pinned(cases.select("case_id", "amount", inputs.alias("vec")))
    profiles = pinned(cases.groupBy("vec").agg(F.min("case_id").alias("case_id")))

    scored = forest.model.transform(profiles.withColumn("features", array_to_vector("vec")))
    scored = scored.select("case_id", "vec", class1_probability(scored).alias("probability"))
    raising = shap_values(spark, model_path, profiles, forest.features).where("shap_value > 0")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("shap_value")).alias("strength"), "feature")))  # as many as features at most
    reasons = raising.groupBy("case_id").agg(F.slice(ranked, 1, max_reasons)["feature"].alias("reasons"))
    judged = scored.join(reasons, "case_id", "left").withColumn("reasons", F.coalesce("reasons", F.array().cast("array<string>"))).drop("case_id")
    judged = pinned(recommend_actions(judged))
    return cases.join(judged, "vec").select("case_id", "amount", "probability", "tier", "action", "reasons")
