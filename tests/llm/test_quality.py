"""The quality classifier on held-out rows, and its parts against direct computation. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from salescast.llm import quality
from salescast.llm.textarrays import text_bytes

DOCS = "doc_id long, text string"
WORDS = "river stone garden winter paper letter music window summer bread water light house road".split()


def rows(count: int) -> tuple[list, list]:
    """Plain sentences (quality 1), and shouting or stuttering texts (quality 0)."""
    rng, docs, labels = random.Random(5), [], []
    for i in range(count):
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        bad = i % 3 == 0
        if bad:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w for w in words for _ in range(6)]
        docs.append((i, " ".join(words)))
        labels.append((i, int(not bad)))
    return docs, labels


def scores(spark, model, texts) -> list[float]:
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    return [r["s"] for r in docs.select("doc_id", quality.quality(F.col("text"), model).alias("s")).orderBy("doc_id").collect()]


def test_held_out_texts(spark):
    docs, labels = rows(600)
    model = quality.learn(spark.createDataFrame(docs[:450], DOCS), spark.createDataFrame(labels, "doc_id long, quality int"))
    found = scores(spark, model, [t for _, t in docs[450:]])
    assert np.mean([(s >= 0.5) == y for s, (_, y) in zip(found, labels[450:])]) > 0.97
    odd = scores(spark, model, [None, "", " \n", "ü", "long " * 400_000])
    assert all(0 <= s <= 1 for s in odd) and odd[0] == odd[1]


def test_few_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, None)], DOCS)
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    assert scores(spark, quality.learn(docs, labels([])), ["x", None]) == [0.5, 0.5]
    assert scores(spark, quality.learn(docs, labels([(1, 1), (2, 1), (3, None), (None, 0)])), ["x", None]) == [1, 1]
    assert scores(spark, quality.learn(spark.createDataFrame([], DOCS), labels([(1, 1)])), ["x"]) == [0.5]


def test_features_approximate_a_gaussian_kernel():
    rng = np.random.default_rng(1)
    a, b = rng.normal(0, 1, (2, 40, quality.STATISTICS))
    zero, one = np.zeros(quality.STATISTICS), np.ones(quality.STATISTICS)
    near = a + 0.3 * b
    found = (quality.features(a, zero, one)[:, :-1] * quality.features(near, zero, one)[:, :-1]).sum(1)
    want = np.exp(-((a - near) ** 2).sum(1) / (2 * quality.WIDTH**2 * quality.STATISTICS))
    assert np.abs(found - want).mean() < 0.08


def test_summed_equations_equal_a_direct_fit(spark):
    docs, labels = rows(120)
    model = quality.learn(spark.createDataFrame(docs, DOCS).repartition(7), spark.createDataFrame(labels, "doc_id long, quality int"))
    stats = quality.statistics(*text_bytes(pa.array([t for _, t in docs])))
    assert np.allclose(stats.mean(0), model.mean)
    x, y = quality.features(stats, model.mean, model.scale), np.array([q for _, q in labels])
    want = np.linalg.solve(x.T @ x + quality.RIDGE * np.eye(x.shape[1]), x.T @ y)
    assert np.allclose(x @ want, x @ model.weights, atol=1e-6)
