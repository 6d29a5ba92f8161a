"""A test of the forest over time, as it would be used: fitted on what had ended, asked about what came next.

A random split lets a model learn from cases that ended after the ones it is tested on. Here no training case ends in or after the
year of the test, so the result shows what the model would have been worth at the time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions import MICROS_PER_DAY
from tracelake.models.forest import score_forest, train_forest
from tracelake.operators.metrics import roc_auc
from tracelake.session import pinned


def utc_year(ts: Column) -> Column:
    return F.year(F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int")))


def yearly_backtest(feats: DataFrame, log: DataFrame, **settings) -> DataFrame:
    """``test_year, n_train, n_test, n_pos, auc`` for every year with test cases and training cases of both labels.

    Test cases begin in the year, by their first event; training cases ended before it. Cases without any time are left
    out. Years are those of UTC. ``settings`` go to the forest, of which a new one is fitted for each year.
    """
    spans = log.groupBy("case_id").agg(utc_year(F.min("ts")).alias("began"), utc_year(F.max("ts")).alias("ended")).where("began IS NOT NULL")
    dated = pinned(feats.join(spans, "case_id"))
    counts = dated.groupBy("began", "ended", "label").count().collect()  # a few numbers for each pair of years
    scored = []
    for year in sorted({r.began for r in counts}):
        known = [r for r in counts if r.ended < year]
        if {r.label for r in known} >= {0, 1}:
            forest = train_forest(dated.where(F.col("ended") < year), **settings)
            rows = score_forest(forest, dated.where(F.col("began") == year)).select("label", "probability")
            scored.append(rows.withColumns({"test_year": F.lit(year), "n_train": F.lit(sum(r["count"] for r in known)).cast("long")}))
    if not scored:
        return dated.sparkSession.createDataFrame([], "test_year int, n_train long, n_test long, n_pos long, auc double")
    by_year = roc_auc(pinned(reduce(DataFrame.union, scored)), ["test_year", "n_train"])
    return by_year.select("test_year", "n_train", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "n_pos", "auc")
