"""Scoring results: current scores, classification metrics, exact AUC and recommended actions.

All metrics are sums of 0/1 counts, so they are computed as grouped counts (partially
aggregated) rather than by collecting predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Risk tiers: red from 0.8, yellow from 0.5, green below; each with its recommended next step.
RED_CUT = 0.8
YELLOW_CUT = 0.5
ACTIONS = {
    "red": "offer instalments or send an urgent reminder",
    "yellow": "prioritise and send a warning letter",
    "green": "no action",
}

# Display names of the comparison metrics, in report order.
METRIC_NAMES = [("accuracy", "Accuracy"), ("precision", "Precision"), ("recall", "Recall"), ("f1", "F1-Score"), ("auc", "AUC")]

# Score buckets for the running sums of the exact AUC.
AUC_BUCKETS = 4096


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest score per (model, case): latest ``scored_at``, ties to the larger ``score_id``."""
    latest = F.max_by(
        F.struct("probability", "scored_at", "score_id"), F.struct("scored_at", "score_id")
    )
    return (
        scores.groupBy("model", "case_id")
        .agg(latest.alias("_s"))
        .select("model", "case_id", "_s.probability", "_s.scored_at", "_s.score_id")
    )


def scored_cases(current: DataFrame, cases: DataFrame, cut: float = 0.5) -> DataFrame:
    """Current scores with a probability, joined to completed cases' labels; ``prediction`` = p >= cut."""
    done = cases.where(F.col("label").isin(0, 1)).select("case_id", "label")
    return (
        current.where(F.col("probability").isNotNull())
        .join(done, "case_id", "inner")
        .select(
            "model",
            "case_id",
            F.col("label").cast("int"),
            "probability",
            (F.col("probability") >= F.lit(cut)).cast("int").alias("prediction"),
        )
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _confusion(scored: DataFrame, keys: list[str]) -> DataFrame:
    y, p = F.col("label"), F.col("prediction")
    return scored.groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def classification_report(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per class precision, recall, F1 and support, plus accuracy, macro and weighted averages.

    A zero denominator gives 0.
    """
    keys = keys or ["model"]
    c = _confusion(scored, keys)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1_1 = _safe_div(2 * tp, 2 * tp + fp + fn)
    f1_0 = _safe_div(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = _safe_div(tp + tn, n)

    def wavg(a, b):
        return _safe_div(a * s0 + b * s1, n)

    rows = F.array(
        F.struct(F.lit("0").alias("row"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"), s1.alias("support")),
        F.struct(
            F.lit("accuracy").alias("row"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            acc.alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("macro avg").alias("row"),
            ((p0 + p1) / 2).alias("precision"),
            ((r0 + r1) / 2).alias("recall"),
            ((f1_0 + f1_1) / 2).alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("row"),
            wavg(p0, p1).alias("precision"),
            wavg(r0, r1).alias("recall"),
            wavg(f1_0, f1_1).alias("f1"),
            n.alias("support"),
        ),
    )
    return c.select(*keys, F.inline(rows)).select(
        *keys, "row", "precision", "recall", "f1", F.col("support").cast("bigint")
    )


def roc_auc(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve per key: the share of (positive, negative) pairs ranked correctly.

    Tied probabilities count one half. Counts per distinct score are bucketed by score
    range, so the running count of lower-scored negatives is a small per-bucket table plus a
    window inside each bucket; no task sees all scores of a model. Null when a class is absent.
    """
    keys = keys or ["model"]
    per_score = scored.groupBy(*keys, "probability").agg(
        F.count_if(F.col("label") == 1).alias("_pos"),
        F.count_if(F.col("label") == 0).alias("_neg"),
    )
    bucket = F.least(F.greatest(F.floor(F.col("probability") * AUC_BUCKETS), F.lit(0)), F.lit(AUC_BUCKETS)).cast("int")
    per_score = per_score.withColumn("_bucket", bucket)
    per_bucket = per_score.groupBy(*keys, "_bucket").agg(F.sum("_neg").alias("_bneg"))
    per_bucket = per_bucket.withColumn(
        "_neg_before_bucket",
        F.coalesce(
            F.sum("_bneg").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_bneg")
    inner = Window.partitionBy(*keys, "_bucket").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_neg_before_in_bucket", F.coalesce(F.sum("_neg").over(inner), F.lit(0)))
    joined = per_score.join(per_bucket, [*keys, "_bucket"], "inner")
    below = F.col("_neg_before_bucket") + F.col("_neg_before_in_bucket")
    twice_wins = F.col("_pos").cast("decimal(38,0)") * (2 * below + F.col("_neg")).cast("decimal(38,0)")
    agg = joined.groupBy(*keys).agg(
        F.sum(twice_wins).alias("_w2"), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg")
    )
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double") * F.lit(2.0)
    return agg.select(
        *keys,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w2").cast("double") / denom).alias("auc"),
        F.col("n_pos").cast("bigint"),
        F.col("n_neg").cast("bigint"),
    )


def risk_tier(p: Column) -> Column:
    return F.when(p >= F.lit(RED_CUT), F.lit("red")).when(p >= F.lit(YELLOW_CUT), F.lit("yellow")).when(
        p.isNotNull(), F.lit("green")
    )


def action_for(tier: Column) -> Column:
    expr = None
    for t, text in ACTIONS.items():
        expr = F.when(tier == F.lit(t), F.lit(text)) if expr is None else expr.when(tier == F.lit(t), F.lit(text))
    return expr


def recommend_actions(scored: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Adds the risk ``tier`` (red >= 0.8, yellow >= 0.5, else green) and the recommended ``action``."""
    tier = risk_tier(F.col(prob_col))
    return scored.withColumn("tier", tier).withColumn("action", action_for(F.col("tier")))


def compare_models(scored: DataFrame) -> DataFrame:
    """Accuracy, class-1 precision, recall and F1, AUC and the number of scored cases, per model."""
    c = _confusion(scored, ["model"])
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    metrics = c.select(
        "model",
        _safe_div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _safe_div(tp, tp + fp).alias("precision"),
        _safe_div(tp, tp + fn).alias("recall"),
        _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        (tp + fp + fn + tn).cast("bigint").alias("n_cases"),
    )
    auc = roc_auc(scored, ["model"]).select("model", "auc")
    return metrics.join(auc, "model", "left").select(
        "model", "accuracy", "precision", "recall", "f1", "auc", "n_cases"
    )


def unpivot_metrics(wide: DataFrame) -> DataFrame:
    """One row per model and metric, named for display, with the score as a double."""
    renamed = wide.select("model", *[F.col(c).cast("double").alias(name) for c, name in METRIC_NAMES])
    return renamed.unpivot(
        "model", [name for _c, name in METRIC_NAMES], "metric", "score"
    ).select("model", "metric", F.col("score").cast("double"))
