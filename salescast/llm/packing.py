"""Packing documents into training sequences of a fixed length, with as few sequences as possible.

Only lengths decide what fits with what, and there are no more different
lengths than tokens in a sequence. So the plan is made on counts per length:
pieces above a third of a sequence are matched in pairs, the largest with the
largest that fits, and smaller pieces go where they leave the least room. The
plan is a table of bounded size; documents join it by length and by their
number among documents of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.numbering import number_within
from salescast.llm.tables import read_table, settled
from salescast.llm.textarrays import BLOCK_BYTES
from salescast.llm.tokens import encoder

CAPACITY = 2048
TOKENIZER = "byte_bpe_50k.json"
END = 0  # id after each document

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """A document's cuts: full sequences, after a shorter first piece if need be."""
    full, rest = divmod(tokens, capacity)
    return [rest] * bool(rest) + [capacity] * full


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: start and length in tokens, and the checksum of the ids.

    The ids are the tokenizer's for the whole text, then id 0. A null text is
    empty and so has one token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            keys, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            start = 0
            while start < len(keys):
                chosen, size = [], 0
                while start + len(chosen) < len(keys) and size < BLOCK_BYTES // 2:
                    chosen.append(texts[start + len(chosen)].as_py() or "")
                    size += len(chosen[-1])
                rows = []
                for key, ids in zip(keys[start:], encode(chosen)):
                    ids, at = np.append(ids, np.uint32(END)).astype("<u4"), 0
                    for piece, length in enumerate(piece_lengths(ids.size, capacity)):
                        rows.append((key, piece, at, length, zlib.crc32(ids[at : at + length].tobytes())))
                        at += length
                start += len(chosen)
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), r)) for r in rows], schema=_ARROW)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


class Place(NamedTuple):
    """Pieces `first` to `first + each * sequences - 1` of a length: `each` per sequence, one after another from `offset`."""

    length: int
    first: int
    each: int
    sequences: int
    sequence: int
    offset: int


class _Bins:
    """Sequences filled alike."""

    def __init__(self, count: int, used: int = 0, places: list[tuple[int, int, int, int]] | None = None):
        self.count, self.used, self.places = count, used, places or []

    def add(self, length: int, first: int, each: int) -> None:
        self.places.append((length, first, each, self.used))
        self.used += length * each

    def split(self, count: int) -> _Bins:
        """Take `count` of the sequences, with the pieces that are in them."""
        taken = _Bins(count, self.used, list(self.places))
        self.places = [(length, first + each * count, each, offset) for length, first, each, offset in self.places]
        self.count -= count
        return taken


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Place]:
    """Where the pieces of each length go. `counts`: pieces by length, none longer than `capacity`."""
    left = {length: n for length, n in counts.items() if n > 0}
    taken = dict.fromkeys(left, 0)
    rooms: dict[int, list[_Bins]] = {}

    def keep(bins: _Bins) -> None:
        rooms.setdefault(capacity - bins.used, []).append(bins)

    def take(length: int, n: int) -> int:
        first = taken[length]
        taken[length] += n
        left[length] -= n
        return first

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= min(length, capacity - length) and left[x] > (x == length)), None)
            n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            bins = _Bins(n)
            if partner == length:
                bins.add(length, take(length, 2 * n), 2)
            else:
                bins.add(length, take(length, n), 1)
                if partner is not None:
                    bins.add(partner, take(partner, n), 1)
            keep(bins)
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            room = min((r for r in rooms if r >= length and rooms[r]), default=None)
            bins = rooms[room].pop() if room is not None else _Bins(left[length])
            each = min((capacity - bins.used) // length, left[length])
            filled = min(bins.count, left[length] // each)
            if filled < bins.count and room is not None:
                keep(rest := bins)
                bins = rest.split(filled)
            else:
                bins.count = filled
            bins.add(length, take(length, each * filled), each)
            keep(bins)
    places, sequence = [], 0
    for bins in (b for same in rooms.values() for b in same if b.count):
        places += [Place(length, first, each, bins.count, sequence, offset) for length, first, each, offset in bins.places]
        sequence += bins.count
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to `capacity` tokens.

    `pieces` is read twice and should be stored. Rows need doc_id, piece,
    start, length and ids_crc32; equal rows are placed one by one.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "length long, first long, each long, sequences long, sequence long, begin long"
    # Bounded by the number of lengths, whatever the number of documents.
    places = F.broadcast(pieces.sparkSession.createDataFrame([tuple(map(int, p)) for p in plan(counts, capacity)], schema))
    numbered = number_within(pieces, "length", ["doc_id", "piece", "start", "ids_crc32"], "number")
    place = F.col("number") - F.col("first")
    fits = (F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("each") * F.col("sequences"))
    return numbered.join(places.withColumnRenamed("length", "_length"), (F.col("length") == F.col("_length")) & fits).select(
        *pieces.columns,
        (F.col("sequence") + F.floor(place / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("begin") + place % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their place in sequences of 2048 tokens.

    `tokenizer_dir` is the folder of the tokenizer file, by default the
    environment's TOKENIZER_DIR; it must be readable on every executor.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(settled(tokenised_pieces(read_table(spark, data_dir, "documents"), path)))
