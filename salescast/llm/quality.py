"""Text quality from document statistics, by a kernel classifier that learns in one pass.

A text becomes a few statistics: the mix of its characters, its words'
lengths and how often they repeat. Random Fourier features turn these into a
space where a linear fit acts as one with a Gaussian kernel. The fit needs only
sums over documents, which every partition makes for itself. The sums are kept
by fold, so leaving a fold out costs a subtraction; scores of left-out documents
then calibrate the fit into probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.tables import read_table, settled
from salescast.llm.textarrays import blocks, prefix_hashes, span_hashes, word_spans

#: Labelled documents to learn from at most, taken by a hash of their id.
SAMPLE = 50_000
FEATURES, FOLDS, RIDGE = 256, 5, 1e-3
#: Width of the Gaussian kernel, in standard deviations per statistic.
WIDTH = 1.5

# Kinds of characters whose shares are statistics; bytes beyond ASCII are a kind of their own.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"()-", "!?", "#$%&*|@^~<>=+_/\\[]{}`"]
_KIND = np.full(256, len(KINDS) + 1, np.uint8)
_KIND[128:] = len(KINDS)
for _i, _chars in enumerate(KINDS):
    _KIND[[ord(c) for c in _chars]] = _i
STATISTICS = len(KINDS) + 2 + 7


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text; zeros for an empty one."""
    out = np.zeros((offsets.size - 1, STATISTICS))
    starts, ends, first = word_spans(data, offsets)
    words, lengths, kinds = span_hashes(prefix_hashes(data), starts, ends), ends - starts, _KIND[data]
    for row, (a, b, i, j) in enumerate(zip(offsets, offsets[1:], first, first[1:])):
        if a == b:
            continue
        mix = np.bincount(kinds[a:b], minlength=len(KINDS) + 2)
        out[row, : mix.size] = np.sqrt(mix / (b - a))
        if i == j:
            continue
        own, size = words[i:j], lengths[i:j]
        counts = np.unique(own, return_counts=True)[1]
        again = np.count_nonzero(own[1:] == own[:-1]) / own.size
        lines = 1 + mix[4]
        out[row, mix.size :] = np.log(own.size), np.log(size.mean()), np.log1p(size.std()), counts.size / own.size, again, counts.max() / own.size, np.log(own.size / lines)
    return out


class Quality(NamedTuple):
    """Means and scales of the statistics, the linear fit, and the calibration's points."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    shares: np.ndarray


def features(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features, and a constant; their products approximate a Gaussian kernel."""
    rng = np.random.default_rng(20240601)
    turn = rng.normal(0, 1 / (WIDTH * np.sqrt(STATISTICS)), (STATISTICS, FEATURES))
    start = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos(np.clip((stats - mean) / scale, -8, 8) @ turn + start) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(stats))])


def _solved(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(gram + RIDGE * np.eye(FEATURES + 1) * max(1.0, gram[-1, -1] / 1000), target)


def _sampled(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """Statistics, label and fold of at most `sample` labelled documents."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = known.orderBy(order).limit(sample).withColumn("fold", F.pmod(order, F.lit(FOLDS)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                stats = pa.array(list(statistics(data, offsets)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([stats, rows.column("label"), rows.column("fold")], ["stats", "label", "fold"])

    # The choice has `sample` rows at most, so it may be broadcast.
    return settled(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "fold").mapInArrow(run, "stats array<double>, label double, fold int"))


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    stats = batch.column("stats").flatten().to_numpy().reshape(-1, STATISTICS)
    return stats, batch.column("label").to_numpy(), batch.column("fold").to_numpy()


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Quality:
    """Learn from at most `sample` labelled documents; `labels` has doc_id and quality (0 or 1).

    A null text is empty. Without any labelled document every text scores 0.5;
    if all labels are equal, every text scores that label.
    """
    rows = _sampled(docs, labels, sample).coalesce(16)
    moments = rows.select(F.posexplode("stats").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("scale")).toPandas().sort_values("at")
    if moments.empty:
        return Quality(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, scale = moments["mean"].to_numpy(), np.maximum(moments["scale"].to_numpy(), 1e-3)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The partition's part of the normal equations, by fold."""
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            stats, label, fold = _arrays(batch)
            x = features(stats, mean, scale)
            for k in range(FOLDS):
                own = x[fold == k]
                total[k] += own.T @ np.column_stack([own, label[fold == k]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = [np.frombuffer(r["sums"]).reshape(FOLDS, FEATURES + 1, FEATURES + 2) for r in rows.mapInArrow(summed, "sums binary").toLocalIterator()]
    folds = np.sum(parts, axis=0)
    every = folds.sum(0)
    without = np.array([_solved(every[:, :-1] - own[:, :-1], every[:, -1] - own[:, -1]) for own in folds])

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's score by the fit that didn't see its fold."""
        for batch in batches:
            stats, label, fold = _arrays(batch)
            score = (features(stats, mean, scale) * without[fold]).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(score), pa.array(label)], ["score", "label"])

    scored = settled(rows.mapInArrow(left_out, "score double, label double"))
    curve = IsotonicRegression(featuresCol="score", labelCol="label").fit(scored)
    return Quality(mean, scale, _solved(every[:, :-1], every[:, -1]), curve.boundaries.toArray(), curve.predictions.toArray())


def quality(text: Column, model: Quality) -> Column:
    """How likely a text is of good quality, from 0 to 1; a null text is empty."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        scores = [features(statistics(data, offsets), model.mean, model.scale) @ model.weights for _, data, offsets in blocks(batch)]
        return pd.Series(np.clip(np.interp(np.concatenate([np.zeros(0), *scores]), model.scores, model.shares), 0, 1))

    return run(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of two thirds of them.

    A document is held out of training if crc32 of its id leaves 1 when divided by 3.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = learn(docs.where("NOT held_out"), read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", "held_out", quality(F.col("text"), model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
