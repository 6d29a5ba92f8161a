"""Rejecting low-quality and toxic documents with a hierarchical empirical-Bayes classifier.

A logistic model gives each document's own evidence from its words and from how its characters are
spread. The evidence of all documents is then summed per host and per path. Each host's rate
is shrunk towards the global one, and each path's rate towards its host's, the more the fewer documents
stand behind it. The path's posterior rate finally serves as the prior of its documents.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import prepare_workers, stored

#: Labelled documents the logistic models are fitted on, chosen by a hash of their id; all if fewer.
MAX_LABELLED = 10_000
#: Leading letters that stand for a word's stem, as many languages add endings to the same stem.
STEM_LENGTHS = (5, 7)
#: Words and stems each model may use, those most strongly tied to its label.
MAX_WORDS = 300
MIN_DOCS = 8
TARGETS = ("low_quality", "toxic")

_WORD = re.compile(r"[^\W\d_]+")
_KINDS = np.zeros(256, np.int64)  # 0 lower case and non-ASCII, 1 capitals, 2 digits, 3 other signs, 4 white space, 5 full stops and commas
_KINDS[65:91], _KINDS[48:58], _KINDS[33:48], _KINDS[58:65], _KINDS[91:97], _KINDS[123:127] = 1, 2, 3, 3, 3, 3
_KINDS[:33], _KINDS[[44, 46]] = 4, 5


def shape_features(text: str) -> list[str]:
    """The share of each kind of character and of repeated lines and words, and the length, in coarse steps."""
    data = np.frombuffer(text.encode(), np.uint8)
    share = np.bincount(_KINDS, np.bincount(data, minlength=256), minlength=6) / max(1, len(data))
    lines = [x for x in text.split("\n") if x]
    words = text.lower().split()
    doubled = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
    steps = [f"{kind}={min(int(s * 25), 12)}" for kind, s in zip(("capitals", "digits", "signs", "blanks", "stops"), share[1:])]
    return [
        *steps,
        f"repeated={int(5 - 5 * len(set(lines)) / max(1, len(lines)))}",
        f"doubled={min(int(doubled * 20), 6)}",
        f"distinct={int(8 * len(set(words)) / max(1, len(words)))}",
        f"length={len(data).bit_length()}",
    ]


def features(text: str | None) -> set[str]:
    """Distinct lower-case words, their stems (marked ``-``) and shape features (marked ``=``)."""
    text = text or ""
    words = set(_WORD.findall(" ".join(set(text.lower().split()))))
    stems = {w[:n] + "-" for n in STEM_LENGTHS for w in words if len(w) > n}
    return words | stems | set(shape_features(text))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic model by Newton steps; the last one is the constant."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w -= np.clip(np.linalg.solve(curve, x.T @ (p - y) + penalty * w), -3, 3)
    return w


def fit_evidence(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> dict[str, dict[str, float]]:
    """Weights per target and feature, the constant under ``""``; a target of which there is only one class has none."""
    prepare_workers(docs.sparkSession)
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg((F.min("quality") == 0).cast("int").alias("low_quality"), (F.max("toxic") == 1).cast("int").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def with_features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 200):  # the features of a text take many times its size
                part = frame[i : i + 200]
                yield part[[*TARGETS]].assign(features=[sorted(features(t)) for t in part["text"]])

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(*TARGETS, "text")
    known = stored(labelled.mapInPandas(with_features, "low_quality int, toxic int, features array<string>"), "labelled")
    totals = known.agg(F.count("*").alias("n"), *(F.sum(t).alias(t) for t in TARGETS)).first()
    seen = known.select(*TARGETS, F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), *(F.sum(t).alias(t) for t in TARGETS))
    weights = {}
    for target in TARGETS:
        positive = totals[target] or 0
        if not 0 < positive < totals["n"]:
            continue
        expected = F.col("n") * positive / totals["n"]
        strength = F.abs(F.col(target) - expected) / F.sqrt(expected)
        is_shape = F.col("feature").contains("=")
        names = [r.feature for r in seen.where((F.col("n") >= MIN_DOCS) & ~is_shape).orderBy(strength.desc(), "feature").limit(MAX_WORDS).collect()]
        names += [r.feature for r in seen.where(is_shape).orderBy("feature").collect()]
        names_column = F.array(*map(F.lit, names))
        found = F.transform(F.array_intersect("features", names_column), lambda f: F.array_position(names_column, f) - 1)
        rows = known.select(F.col(target).alias("y"), found.alias("at")).toArrow().combine_chunks()
        at = rows["at"].combine_chunks()
        x = np.zeros((len(rows), len(names)), np.float32)
        x[at.value_parent_indices().to_numpy(), at.flatten().to_numpy()] = 1
        w = fit_logistic(x, rows["y"].to_numpy().astype(np.float64))
        weights[target] = dict(zip([*names, ""], w.tolist()))
    return weights


def evidence(docs: DataFrame, text: Column, weights: dict[str, dict[str, float]]) -> Column:
    """The log odds of each target by a document's own text, as a struct; -20 for a target without a model."""
    prepare_workers(docs.sparkSession)
    data = docs.sparkSession.sparkContext.broadcast(pickle.dumps(weights))
    kind = ", ".join(f"{t} double" for t in TARGETS)

    @F.pandas_udf(kind)
    def log_odds(texts: pd.Series) -> pd.DataFrame:
        models = pickle.loads(data.value)
        used = set().union(*models.values())
        found = [features(t) & used for t in texts]
        return pd.DataFrame({t: [models[t][""] + sum(models[t].get(f, 0.0) for f in fs) if t in models else -20.0 for fs in found] for t in TARGETS}, dtype="float64")

    return log_odds(text)


def _rate(total: str, n: str, prior: Column, weight: float) -> Column:
    return (F.col(total) + weight * prior) / (F.col(n) + weight)


def _prior_weight(groups: DataFrame, target: str, mean: float) -> float:
    """How many documents the prior counts for: many if groups differ no more than chance makes them."""
    row = groups.agg(F.sum(F.col("n") * (F.col(target) / F.col("n") - mean) ** 2).alias("spread"), F.sum("n").alias("n"), F.count("*").alias("groups")).first()
    between = (row.spread - (row.groups - 1) * mean * (1 - mean)) / row.n
    return float(min(1e4, max(2.0, mean * (1 - mean) / max(between, 1e-9) - 1)))


def posterior_shifts(scored: DataFrame, host: str, path: str) -> DataFrame:
    """Per host and path, how far its posterior rates move the log odds of its documents from the global rate."""
    rate = {t: F.sum(1 / (1 + F.exp(-F.col(f"_evidence.{t}")))).alias(t) for t in TARGETS}
    paths = stored(scored.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path")).agg(F.count("*").alias("n"), *rate.values()), "path-rates")
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("host_n"), *(F.sum(t).alias(f"host_{t}") for t in TARGETS))
    total = paths.agg(F.sum("n").alias("n"), *(F.sum(t).alias(t) for t in TARGETS)).first()
    both = paths.withColumnRenamed("_host", "_h").join(hosts, F.col("_h").eqNullSafe(F.col("_host"))).drop("_h")
    shifts = []
    for t in TARGETS:
        mean = min(1 - 1e-6, max(1e-6, (total[t] or 0) / max(1, total["n"] or 0)))
        weight = _prior_weight(paths, t, mean) if total["n"] else 2.0
        local = _rate(t, "n", _rate(f"host_{t}", "host_n", F.lit(mean), weight), weight)
        shifts.append((F.log(local / (1 - local)) - float(np.log(mean / (1 - mean)))).alias(f"_shift_{t}"))
    return stored(both.select("_host", "_path", *shifts), "path-shifts")


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``p_low_quality``, ``p_toxic`` and ``keep`` for every document, beside its other columns but ``text``.

    ``docs`` has ``doc_id``, ``text`` and the two columns that name a document's host and its path there;
    ``labels`` has ``doc_id``, ``quality`` (0 is low) and ``toxic`` (1 is toxic). A document is kept unless one of the
    probabilities exceeds a half. Null texts count as empty; null hosts and paths are groups of their own; labels
    with a null are left out, and of repeated labels the worse one counts. Without labels of both classes
    nothing is rejected on that ground. Columns with the names of the results are replaced.
    """
    results = [*(f"p_{t}" for t in TARGETS), "keep"]
    others = [c for c in docs.columns if c not in ("text", *results)]
    found = evidence(docs, F.col("text"), fit_evidence(docs, labels, max_labelled))
    scored = stored(docs.select(*others, found.alias("_evidence")), "text-evidence")
    shifts = posterior_shifts(scored, host, path)
    out = scored.join(shifts, F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path")), "left")
    for t in TARGETS:
        out = out.withColumn(f"p_{t}", 1 / (1 + F.exp(-(F.col(f"_evidence.{t}") + F.coalesce(F.col(f"_shift_{t}"), F.lit(0.0))))))
    keep = (F.col("p_low_quality") <= 0.5) & (F.col("p_toxic") <= 0.5)
    return out.withColumn("keep", keep).select(*others, *results)
