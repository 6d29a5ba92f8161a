"""Exact sizes, class quotas and partition independence of samples and splits."""

import math

import pytest
from pyspark.sql import functions as F

from tracelake.operators import sampling as S


def frame(spark, n, pos):
    rows = [(f"c{i}", 1 if i < pos else 0) for i in range(n)]
    return spark.createDataFrame(rows, "case_id string, label int")


def test_stratified_sizes_and_ratio(spark):
    df = frame(spark, 1003, 301)
    out = S.stratified_split(df)
    test = out.where("split = 'test'")
    assert out.count() == 1003
    assert test.count() == math.ceil(0.2 * 1003)
    per = {r["label"]: r["count"] for r in test.groupBy("label").count().collect()}
    assert per == {1: 60, 0: 141}


def test_split_is_partition_independent(spark):
    df = frame(spark, 500, 120)
    a = {tuple(r) for r in S.stratified_split(df).collect()}
    b = {tuple(r) for r in S.stratified_split(df.repartition(7)).collect()}
    assert a == b


def test_random_split_size(spark):
    df = frame(spark, 827, 100)
    out = S.random_split(df)
    assert out.where("split = 'train'").count() == math.floor(0.8 * 827)
    assert out.select("case_id").distinct().count() == 827


def test_sample_rows_min_n(spark):
    df = frame(spark, 30, 10)
    assert S.sample_rows(df, n=1000).count() == 30
    s = S.sample_rows(df, n=7)
    assert s.count() == 7 and s.select("case_id").distinct().count() == 7
    assert {r[0] for r in s.collect()} == {r[0] for r in S.sample_rows(df.repartition(3), n=7).collect()}


def test_sample_cases_keeps_whole_cases(spark):
    rows = [(f"c{i % 50}", "a", None, i, None) for i in range(400)]
    log = spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq long, amount double")
    out = S.sample_cases(log, n=10)
    assert out.select("case_id").distinct().count() == 10
    assert out.count() == 80
    assert out.groupBy("case_id").count().where(F.col("count") != 8).count() == 0


def _md5_rank(seed, purpose, key):
    import hashlib

    return int(hashlib.md5(f"{seed}:{purpose}:{key}".encode()).hexdigest()[:8], 16), key


@pytest.mark.parametrize("bucket_bits", [16, 3])
def test_choices_equal_brute_force(spark, monkeypatch, bucket_bits):
    monkeypatch.setattr(S, "BUCKET_BITS", bucket_bits)
    n, pos = 777, 205
    df = frame(spark, n, pos)
    labels = {f"c{i}": 1 if i < pos else 0 for i in range(n)}

    test = {r["case_id"] for r in S.stratified_split(df, seed=9).where("split = 'test'").collect()}
    quotas = S.stratified_quotas({0: n - pos, 1: pos}, 0.2)
    want = set()
    for lab, q in quotas.items():
        keys = sorted((k for k, v in labels.items() if v == lab), key=lambda k: _md5_rank(9, "split", k))
        want |= set(keys[:q])
    assert test == want

    train = {r["case_id"] for r in S.random_split(df, seed=4).where("split = 'train'").collect()}
    keys = sorted(labels, key=lambda k: _md5_rank(4, "random_split", k))
    assert train == set(keys[: math.floor(0.8 * n)])

    sample = {r["case_id"] for r in S.sample_rows(df, n=50, seed=2).collect()}
    assert sample == set(sorted(labels, key=lambda k: _md5_rank(2, "sample", k))[:50])


def test_empty_input(spark):
    df = spark.createDataFrame([], "case_id string, label int")
    assert S.stratified_split(df).count() == 0
    assert S.random_split(df).count() == 0
    assert S.sample_rows(df, n=5).count() == 0
