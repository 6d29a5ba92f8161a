"""Random-forest outcome model on prefix features (MLlib).

Features are ``amount`` followed by one count per activity seen in any prefix, in binary
order. The ordered feature names are stored next to the model so that new data is scored by
name: absent activities count 0 and unknown ones are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators.features import feature_labels, feature_names
from tracelake.operators.sampling import sample_rows
from tracelake.session import materialize

# Forest settings: 100 trees, Gini impurity, bootstrap samples, sqrt(features) per split,
# the deepest trees MLlib allows.
NUM_TREES = 100
MAX_DEPTH = 30
MAX_BINS = 128
SEED = 42
# Memory for node statistics per pass: more nodes are split per pass over the data.
MAX_MEMORY_MB = 1024
# Rows the forest is fitted on. Of more cases, those alike are merged into rows with a weight, so that all of them count.
TRAINING_ROWS = 200_000
# Quantiles by which merged cases tell amounts apart: many more than the bins of the forest.
AMOUNT_STEPS = 1_000
MERGED_PARTITIONS = 32


@dataclass
class Forest:
    model: RandomForestClassificationModel
    features: list[str]


def feature_array(features: list[str], amount: Column, count_of) -> Column:
    """The model inputs in stored order as ``array<double>``; ``count_of(name)`` gives an activity's value."""
    parts = [amount.cast("double")] + [F.coalesce(count_of(a).cast("double"), F.lit(0.0)) for a in features[1:]]
    return F.array(*parts)


def feature_vector(features: list[str], amount: Column, count_of) -> Column:
    """Assembles the model vector in stored order."""
    return array_to_vector(feature_array(features, amount, count_of))


def vectorize(feats: DataFrame, features: list[str]) -> DataFrame:
    """Adds ``features`` (a vector) to rows of ``case_id, amount, counts, label``."""
    vec = feature_vector(features, F.col("amount"), lambda a: F.col("counts").getItem(a))
    return feats.withColumn("features", vec)


def merged_cases(feats: DataFrame, features: list[str], total: int, rows: int) -> DataFrame:
    """All ``total`` cases as about ``rows`` rows of ``features, label, weight``; the weights add up to the cases.

    Cases with the same label and counts and an amount between the same two quantiles are alike. The more there are, the
    more rows stand for them, so that bootstrap samples of the rows vary little more than those of single cases.
    """
    quantiles = feats.approxQuantile("amount", [i / AMOUNT_STEPS for i in range(AMOUNT_STEPS + 1)], 0.1 / AMOUNT_STEPS)
    steps = sorted(set(quantiles))
    bucket = Bucketizer(splits=[-math.inf, *steps, math.inf], inputCol="amount", outputCol="_step", handleInvalid="keep")
    counts = feature_array(features, F.lit(0.0), lambda a: F.col("counts").getItem(a))
    alike = bucket.transform(feats).groupBy(F.col("_step").cast("int").alias("_step"), counts.alias("_counts"), "label").agg(F.count("*").alias("_n"))
    amount = F.get(F.array(*map(F.lit, [steps[0], *steps, math.nan])), F.col("_step"))
    parts = F.greatest(F.lit(1), F.round(F.col("_n") * rows / total)).cast("int")
    split = alike.select(
        F.concat(F.array(amount), F.slice("_counts", 2, len(features))).alias("_values"),
        F.col("label").cast("double").alias("label"),
        (F.col("_n") / parts).alias("weight"),
        F.explode(F.sequence(F.lit(1), parts)).alias("_part"),
    )
    # The same rows in the same places every time, as the bootstrap samples depend on them.
    placed = split.repartition(MERGED_PARTITIONS, "_values", "_part").sortWithinPartitions("_values", "label", "_part")
    return placed.select(array_to_vector("_values").alias("features"), "label", "weight")


def train_forest(
    feats: DataFrame,
    features: list[str] | None = None,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    max_rows: int = TRAINING_ROWS,
) -> Forest:
    """Fits the forest on all ``case_id, amount, counts, label`` rows; if there are more than ``max_rows``, those alike are merged."""
    names = features or feature_names(feats)
    total = feats.count()
    if total > max_rows:
        data = materialize(merged_cases(feats, names, total, max_rows))
    else:
        mixed = sample_rows(feats.select("case_id", "amount", "counts", "label"), "case_id", max_rows, seed, "forest")
        data = materialize(vectorize(mixed, names).select("features", F.col("label").cast("double").alias("label"), F.lit(1.0).alias("weight")))
    rf = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        seed=seed,
        maxMemoryInMB=MAX_MEMORY_MB,
        cacheNodeIds=True,
        labelCol="label",
        featuresCol="features",
        weightCol="weight",
    )
    return Forest(rf.fit(data), names)


def class1_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability")).getItem(1)


def score_forest(forest: Forest, feats: DataFrame) -> DataFrame:
    """Adds the class-1 ``probability`` and ``prediction`` (1 only when the probability exceeds 0.5)."""
    data = vectorize(feats, forest.features)
    out = forest.model.transform(data)
    out = out.withColumn("_p1", class1_probability(out)).drop("probability", "prediction", "features", "rawPrediction")
    return out.withColumnRenamed("_p1", "probability").withColumn(
        "prediction", (F.col("probability") > F.lit(0.5)).cast("int")
    )


def feature_importance(forest: Forest, spark: SparkSession) -> DataFrame:
    """Features by mean impurity decrease (normalised to sum to 1), ranked; ties by name."""
    imp = forest.model.featureImportances.toArray().tolist()
    rows = [(name, float(imp[i]) if i < len(imp) else 0.0) for i, name in enumerate(feature_labels(forest.features))]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
    return df.withColumn("rank", rank.cast("int"))


def save_forest(forest: Forest, spark: SparkSession, path: str) -> None:
    """Stores the model and its ordered feature names (a Parquet table ``feature, position``)."""
    forest.model.write().overwrite().save(f"{path}/model")
    names = spark.createDataFrame([(n, i) for i, n in enumerate(forest.features)], "feature string, position int")
    names.coalesce(1).write.mode("overwrite").parquet(f"{path}/features")


def load_forest(spark: SparkSession, path: str) -> Forest:
    model = RandomForestClassificationModel.load(f"{path}/model")
    rows = spark.read.parquet(f"{path}/features").orderBy("position").collect()
    return Forest(model, [r["feature"] for r in rows])


# Scenario form defaults: the amount field starts at 35, and Payment is never offered as ticked.
DEFAULT_AMOUNT = 35.0
PINNED_ZERO = ("Payment",)


def score_scenarios(forest: Forest, scenarios: DataFrame, pinned_zero: tuple[str, ...] = PINNED_ZERO) -> DataFrame:
    """Scores what-if submissions: an amount and the activities ticked as already happened.

    Each model activity is 1 when its exact name is ticked (repeats once), pinned activities
    stay 0, unknown names are ignored, a null list ticks nothing, and a null amount means
    35. A negative amount is rejected: probability and prediction are null.
    """
    amount = F.coalesce(F.col("amount"), F.lit(DEFAULT_AMOUNT))
    checked = F.coalesce(F.col("checked"), F.array().cast("array<string>"))

    def flag(a: str) -> Column:
        if a in pinned_zero:
            return F.lit(0.0)
        return F.array_contains(checked, F.lit(a)).cast("double")

    vec = feature_vector(forest.features, amount, flag)
    data = scenarios.withColumn("features", vec).withColumn("_ok", amount >= F.lit(0.0))
    out = forest.model.transform(data)
    p = F.when(F.col("_ok"), class1_probability(out))
    return out.select(
        "scenario_id",
        p.alias("probability"),
        F.when(F.col("_ok"), (class1_probability(out) > F.lit(0.5)).cast("int")).alias("prediction"),
    )
