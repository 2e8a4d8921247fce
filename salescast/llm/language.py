"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every training text per language, in Spark.
The matrix of log-probabilities (buckets x languages, a fixed number of
buckets) goes to the executors, which score whole texts in numpy batches.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.tables import read_table
from salescast.llm.textarrays import blocks

ORDERS = (1, 2, 3)
BITS = 16
SMOOTHING = 0.5
UNKNOWN = "und"

GAP = 0x20


class LanguageModel(NamedTuple):
    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray  # languages x (buckets + 1); the last bucket is for n-grams that cross texts


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For the first two Unicode planes: letters in lower case, marks as they are, all else as a gap."""
    table = np.full(0x20000, GAP, np.uint32)
    for code in range(table.size):
        char = chr(code)
        if unicodedata.category(char)[0] in "LM":
            small = char.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts with a gap of any length as one, and each text's start; the last offset is the end."""
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    table = _letters()
    codes = np.where(codes < table.size, table[np.minimum(codes, table.size - 1)], codes)
    kept = np.ones(codes.size, bool)
    kept[1:] = (codes[1:] != GAP) | (codes[:-1] != GAP)
    kept[offsets[:-1][np.diff(offsets) > 0]] = True
    return codes[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def _ngrams(codes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram that starts at each character."""
    padded = np.concatenate([codes, np.zeros(max(ORDERS), np.uint32)])
    ends = np.unique(offsets[1:][np.diff(offsets) > 0])
    for order in ORDERS:
        gram = np.full(codes.size, order, np.uint32)
        for place in range(order):
            gram = gram * np.uint32(16777619) + padded[place : place + codes.size]
        buckets = (gram * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        for back in range(1, order):
            buckets[np.maximum(ends - back, 0)] = 1 << BITS
        if order == 1:
            buckets[codes == GAP] = 1 << BITS
        yield buckets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for rows, data, offsets in blocks(batch):
            languages = np.array(rows.column("lang").to_pylist(), dtype=object)
            codes, offsets = _characters(data, offsets)
            of_character = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
            grams = list(_ngrams(codes, offsets))
            for language in set(languages):
                own = languages == language
                texts[language] = texts.get(language, 0) + int(own.sum())
                total = counts.setdefault(language, np.zeros((1 << BITS) + 1, np.int64))
                mask = own[of_character]
                for buckets in grams:
                    total += np.bincount(buckets[mask], minlength=total.size)
    for language, total in counts.items():
        total[-1] = texts[language]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * seen.size), pa.array(seen, pa.int32()), pa.array(total[seen])], ["lang", "bucket", "n"])


def train(docs: DataFrame) -> LanguageModel:
    """Learn from the `text` and `lang` of all rows with a language.

    What reaches the driver is one number per language and bucket.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    counts = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts.column("lang").to_pylist()))
    table = np.zeros((len(languages), (1 << BITS) + 1))
    table[np.searchsorted(languages, counts.column("lang").to_pylist()) if languages else [], counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    prior, table[:, -1] = table[:, -1].copy(), 0
    table[:, :-1] += SMOOTHING
    log_probability = np.log(np.maximum(table, 1e-300)) - np.log(table.sum(1, keepdims=True))
    log_probability[:, -1] = 0
    return LanguageModel(languages, np.log(prior / max(prior.sum(), 1)), log_probability)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The `keep` columns with `lang_pred` and `score`, the model's probability of that language.

    A null text, a text without a letter, or a model without languages gives
    `und` and 0.
    """
    kept = docs.select(*keep, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, prior, log_probability = shared.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                codes, offsets = _characters(data, offsets)
                total = np.zeros((len(languages), rows.num_rows)) + prior[:, None]
                filled = np.diff(offsets) > 0
                for buckets in _ngrams(codes, offsets):
                    for i, own in enumerate(log_probability):
                        if codes.size:
                            total[i, filled] += np.add.reduceat(own[buckets], offsets[:-1][filled])
                known = rows.column("_letters").to_numpy(zero_copy_only=False) & bool(languages)
                best, chance = np.full(rows.num_rows, len(languages)), np.zeros(rows.num_rows)
                if languages:
                    odds = np.exp(total - total.max(0))
                    best[known], chance[known] = total.argmax(0)[known], (1 / odds.sum(0))[known]
                own = [rows.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*own, pa.array(names[best], pa.string()), pa.array(chance)], names=[*keep, "lang_pred", "score"])

    return kept.mapInArrow(score, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them.

    A document is held out of training if crc32 of its id leaves 2 modulo 4.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")
    )
    return identify(docs, train(docs.where("NOT held_out")), ["doc_id", "held_out"])
