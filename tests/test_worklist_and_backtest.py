"""The worklist of open cases and the yearly test of the forest."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracelake.models import backtest as BT
from tracelake.plans import models


def test_explaining_folders_in_turn_uses_the_forest_of_each(spark, sf0001, odd_dir):
    for data_dir in (sf0001, odd_dir, sf0001):
        told = models.shap_values(spark, data_dir, n=20).groupBy("case_id").agg((F.sum("shap_value") + F.first("base_value")).alias("p"))
        both = told.join(models.forest_holdout_scores(spark, data_dir), "case_id").collect()
        assert len(both) == 20
        for r in both:
            assert r.p == pytest.approx(r.probability)


def test_backtest_learns_only_from_cases_that_had_ended(spark):
    # Cases made up for the test: the amount tells the outcome until 2021, and the opposite from 2022 on.
    cases, events = [], []
    for i in range(400):
        year = 2019 + i % 4
        amount = float(i // 4)
        label = int(amount >= 50) if year < 2022 else int(amount < 50)
        cases.append((f"c{i}", amount, {"Create": 1}, label))
        end = dt.datetime(year, 12, 31, 23, 59) if i % 8 < 4 else dt.datetime(year + 1, 1, 1)
        events += [(f"c{i}", dt.datetime(year, 1, 1)), (f"c{i}", end), (f"c{i}", None)]
    cases += [("untimed", 1.0, {"Create": 1}, 1)]
    events += [("untimed", None)]
    feats = spark.createDataFrame(cases, "case_id string, amount double, counts map<string,bigint>, label int")
    log = spark.createDataFrame(events, "case_id string, ts timestamp")
    got = {r.test_year: r for r in BT.yearly_backtest(feats, log, num_trees=5, max_depth=4).collect()}
    assert {y: (r.n_train, r.n_test, r.n_pos) for y, r in got.items()} == {2020: (50, 100, 50), 2021: (150, 100, 50), 2022: (250, 100, 50)}
    assert got[2020].auc > 0.95 and got[2021].auc > 0.95 and got[2022].auc < 0.05
    assert BT.yearly_backtest(feats.limit(0), log).count() == 0
