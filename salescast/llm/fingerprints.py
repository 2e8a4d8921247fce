"""MinHash fingerprints of texts, and near-copies found through them.

A text's fingerprint holds, for each of 128 hash permutations of its
five-word shingles, the low byte of the smallest hash. The share of equal
bytes estimates the Jaccard similarity of two texts' shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.components import components
from salescast.llm.tables import settled
from salescast.llm.textarrays import blocks, mix, shingle_hashes, word_hashes

WORDS = 5
PERMUTATIONS = 128
SIMILARITY = 0.8
ROWS_PER_BAND = 4

_STEP = 1 << 13


def permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and shifts of `count` universal hash functions on 32 bits."""
    rng = np.random.default_rng(count)
    return rng.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 2**32, count, dtype=np.uint32)


def signatures(shingles: np.ndarray, first: np.ndarray, count: int = PERMUTATIONS) -> np.ndarray:
    """Smallest hash of each text's shingles under each permutation; all ones for a text without shingles."""
    multiply, shift = permutations(count)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full((first.size - 1, count), 0xFFFFFFFF, np.uint32)
    hashed = np.empty((count, min(_STEP, max(values.size, 1))), np.uint32)
    text = 0
    for start in range(0, values.size, _STEP):
        part = values[start : start + _STEP]
        own = hashed[:, : part.size]
        np.multiply(multiply[:, None], part[None], out=own)
        own += shift[:, None]
        text = int(np.searchsorted(first, start, side="right")) - 1
        last = int(np.searchsorted(first, start + part.size, side="left"))
        bounds = np.clip(first[text:last] - start, 0, part.size)
        filled = np.flatnonzero(np.diff(np.append(bounds, part.size)) > 0)
        lowest = np.minimum.reduceat(own, bounds[filled], axis=1).T
        np.minimum(out[text + filled], lowest, out=lowest)
        out[text + filled] = lowest
    return out


def text_signatures(data: np.ndarray, offsets: np.ndarray, words: int = WORDS, count: int = PERMUTATIONS) -> np.ndarray:
    hashes, first = word_hashes(data, offsets)
    return signatures(*shingle_hashes(hashes, first, words), count)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows of fingerprint bytes; unequal sets agree in 1 of 256 bytes by chance."""
    return np.clip(((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256), 0, 1)


def fingerprint(docs: DataFrame, columns: dict[str, str] | None = None, words: int = WORDS) -> DataFrame:
    """Replace text columns by their fingerprints, 256 hexadecimal digits; other columns stay.

    `columns` maps each text column to its fingerprint's name, by default
    `text` to `fingerprint`; input columns of those names are replaced. Equal
    texts have equal fingerprints. Texts that are null, empty or without words
    all have the same one. A text of fewer than `words` words is a single
    shingle.
    """
    columns = columns or {"text": "fingerprint"}
    keep = [c for c in docs.columns if c not in columns and c not in columns.values()]
    schema = docs.select(*keep).schema
    for name in columns.values():
        schema = schema.add(name, "string")

    def digits(batch: pa.RecordBatch, column: str) -> pa.Array:
        found = [text_signatures(data, offsets, words).astype(np.uint8) for _, data, offsets in blocks(batch, column)]
        return pa.array([row.tobytes().hex() for part in found for row in part], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*own, *[digits(batch, c) for c in columns]], names=[*keep, *columns.values()])

    return docs.select(*keep, *columns).mapInArrow(run, schema)


def compare(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a likeness (0 to 1, null without a fingerprint) for each named pair of fingerprint columns."""

    def of(a: str, b: str) -> Column:
        @F.pandas_udf("double")
        def run(left: pd.Series, right: pd.Series) -> pd.Series:
            both = (left.notna() & right.notna()).to_numpy()
            out = np.full(len(left), np.nan)
            if both.any():
                a, b = (np.frombuffer(bytes.fromhex("".join(side[both])), np.uint8).reshape(int(both.sum()), -1) for side in (left, right))
                out[both] = likeness(a, b)
            return pd.Series(out).astype("object").where(both, None)

        return run(a, b)

    return rows.withColumns({name: of(*pair) for name, pair in pairs.items()})


def near_copies(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Links between different texts whose shingle sets are alike, as `text_id`, `near_id` and their `jaccard`.

    Equal shingle sets are one text, named by its smallest doc_id. Texts that
    share a band of their signatures, directly or through others, are compared
    on their full sets. The links connect all that pairs of at least this
    similarity connect; a group of near-copies is joined without all its pairs.
    Texts without words link with nothing.
    """
    from salescast.llm.duplicates import confirmed_links, set_nodes  # which needs this module's signatures

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                hashes, first = shingle_hashes(*word_hashes(data, offsets), words)
                signature = signatures(hashes, first).astype(np.uint64).reshape(rows.num_rows, -1, ROWS_PER_BAND)
                weights = mix(np.arange(1, ROWS_PER_BAND + 1, dtype=np.uint64))
                bands = mix((signature * weights).sum(2, dtype=np.uint64) + np.arange(signature.shape[1], dtype=np.uint64))
                sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
                columns = [rows.column("doc_id"), pa.array(set_nodes(sets)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "shingles", "bands"])

    texts = settled(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(run, "doc_id long, node long, shingles array<long>, bands array<long>")
        .where("size(shingles) > 0 AND doc_id IS NOT NULL")
        .groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands"))
        .withColumn("n_shingles", F.size("shingles"))
    )
    banded = texts.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = components(banded.join(hubs, "band").where("node <> hub").select("node", "hub").distinct())
    clusters = stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
    links = confirmed_links(docs, texts, clusters, words, round(100 * similarity, 9))
    sides = [texts.select(F.col("node").alias(node), F.struct("first_id", "shingles").alias(side)) for node, side in (("node", "a"), ("near", "b"))]
    shared = F.size(F.array_intersect("a.shingles", "b.shingles"))
    return links.distinct().join(sides[0], "node").join(sides[1], "near").select(
        F.greatest("a.first_id", "b.first_id").alias("text_id"),
        F.least("a.first_id", "b.first_id").alias("near_id"),
        (shared / (F.size("a.shingles") + F.size("b.shingles") - shared)).alias("jaccard"),
    ).distinct()
