"""Toxicity scores: a weighted lexicon found by Aho-Corasick in folded text.

Folding lower-cases, turns look-alike letters and digits into the letters they
stand for, and everything else into gaps. The lexicon holds beginnings of
words ("clown" also finds "c1owns") with weights learnt from labelled
documents. A match inside an exception phrase doesn't count. The weights found
are set against the text's length by a small logistic fit.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.tables import read_table, settled

#: Labelled documents of each class to learn from, taken by a hash of their id.
SAMPLE = 8_000
#: Word beginnings are this many letters long at least and at most.
SHORTEST, LONGEST = 3, 10

# Letters of other scripts, digits and signs that are written for Latin letters.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "к": "k", "м": "m", "т": "t", "н": "h", "в": "b", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "һ": "h", "ո": "n",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ν": "v", "τ": "t", "ι": "i", "κ": "k", "υ": "u", "ɑ": "a", "ɡ": "g", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
    "l": "i",  # "1" and "|" are written for both, so they are one letter here
    "|": "i",
}


class _Folding(dict):
    """Table for str.translate, filled as characters appear."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if 0xFF00 < code < 0xFF5F or 0x1D400 <= code < 0x1D800:  # full-width and mathematical letters
            char = unicodedata.normalize("NFKC", char).lower()
        char = LOOK_ALIKES.get(char, char)
        self[code] = char = char if char.isalpha() else "" if unicodedata.category(char[:1] or " ") in ("Cf", "Mn") else " "
        return char


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text with single letters for all their disguises; a gap stands before its first word."""
    return " " + (text or "").lower().translate(_FOLDING)


class Lexicon(NamedTuple):
    """Weights of word beginnings, exception phrases, and the fit of (log weight, log words, 1)."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    fit: tuple[float, float, float] = (4.0, -0.5, -4.0)


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for start, weight in lexicon.weights.items():
        found.add_word(" " + start, (len(start) + 1, weight))
    for phrase in lexicon.exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None))
    if not len(found):
        return None
    found.make_automaton()
    return found


def _measure(automaton: ahocorasick.Automaton | None, text: str | None) -> tuple[float, float]:
    """Summed weight of the matches outside exception phrases, and the number of gaps."""
    if automaton is None or not text:
        return 0.0, 1.0
    folded = fold(text)
    matches = [(end - length + 1, end, weight) for end, (length, weight) in automaton.iter(folded)]
    if not matches:
        return 0.0, 1.0
    phrases = [(start, end) for start, end, weight in matches if weight is None]
    total = sum(w for start, end, w in matches if w is not None and not any(a <= start and end <= b for a, b in phrases))
    return total, 1.0 + folded.count(" ")


def _inputs(measured: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(measured[:, 0]), np.log(measured[:, 1]) * (measured[:, 0] > 0), np.ones(len(measured))])


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score of a text from 0 to 1. Null and empty texts score as texts without a match."""

    @F.pandas_udf("double")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(lexicon)
        for texts in parts:
            measured = np.array([_measure(automaton, t) for t in texts]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(_inputs(measured) @ np.array(lexicon.fit), -30, 30))))

    return run(text)


def _count_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word beginning occurs, in parts of bounded size."""

    def flush(counts: dict[str, list[int]]) -> pa.RecordBatch:
        toxic, clean = zip(*counts.values())
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], ["start", "toxic", "clean"])

    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = set(fold(text.as_py()).split())
            for start in {w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}:
                counts.setdefault(start, [0, 0])[0 if label else 1] += 1
            if len(counts) > 200_000:
                yield flush(counts)
                counts = {}
    if counts:
        yield flush(counts)


def _choose(rows: Iterable[tuple[str, int, int]], toxic: int, clean: int, tried: int) -> dict[str, float]:
    """Beginnings that mark toxic texts beyond chance: of each family that begins alike, the strongest, then the longest."""
    scored = []
    for start, t, c in rows:
        share, base = t / (t + c), toxic / (toxic + clean)
        if share <= base:
            continue
        evidence = t * np.log(share / base) + (c * np.log((1 - share) / (1 - base)) if c else 0)
        weight = np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))
        if evidence > np.log(tried) and weight > 1.5:
            scored.append((-evidence, -len(start), start, weight))
    chosen: dict[str, float] = {}
    for _, _, start, weight in sorted(scored):
        if not any(start.startswith(c) or c.startswith(start) for c in chosen):
            chosen[start] = float(weight)
    return chosen


def _count_phrases(weights: dict[str, float]):
    """In how many toxic and clean texts each two-word phrase around a lexicon word occurs."""
    starts = tuple(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                words = fold(text.as_py()).split()
                at = [i for i, word in enumerate(words) if word.startswith(starts)]
                phrases = {" ".join(words[i : i + 2]) for j in at for i in (j - 1, j) if 0 <= i < len(words) - 1}
                (toxic if label else clean).update(phrases)
            phrases = list(toxic | clean)
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrases, pa.string()), pa.array([toxic[p] for p in phrases], pa.int64()), pa.array([clean[p] for p in phrases], pa.int64())],
                ["phrase", "toxic", "clean"],
            )

    return run


def _fit(measured: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small ridge."""
    x, w = _inputs(measured), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return tuple(float(v) for v in w)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn weights, exceptions and fit from at most `sample` labelled documents of each class.

    `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1). Without
    documents of both classes the lexicon is empty and every text scores low.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(sample).unionByName(known.where("toxic = 0").orderBy(order).limit(sample))
    # At most 2 * sample rows, so broadcasting them and settling their texts is bounded.
    texts = settled(docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, fit=(0.0, 0.0, -4.0))
    counted = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    starts = texts.mapInArrow(_count_starts, "start string, toxic long, clean long").groupBy("start").agg(*counted).where("toxic >= 3").toArrow()
    weights = _choose(zip(*(starts.column(c).to_pylist() for c in starts.column_names)), sizes[1], sizes[0], max(starts.num_rows, 10))
    phrases = texts.mapInArrow(_count_phrases(weights), "phrase string, toxic long, clean long").groupBy("phrase").agg(*counted)
    lexicon = Lexicon(weights, frozenset(r["phrase"] for r in phrases.where("toxic = 0 AND clean >= 5").collect()) if weights else frozenset())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon)
        for batch in batches:
            measured = [_measure(automaton, text.as_py()) for text in batch.column("text")]
            columns = [pa.array([m[i] for m in measured], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("toxic")], ["weight", "gaps", "toxic"])

    found = texts.mapInArrow(measure, "weight double, gaps double, toxic int").toArrow()
    measured = np.column_stack([found.column("weight").to_numpy(), found.column("gaps").to_numpy()])
    return lexicon._replace(fit=_fit(measured, found.column("toxic").to_numpy()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them.

    A document is held out of training if 5 divides crc32 of its id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    lexicon = learn(docs.where("NOT held_out"), read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
