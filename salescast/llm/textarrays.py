"""Texts of an Arrow batch as numpy arrays: bytes, words, word hashes and word shingles.

A batch's texts are one array of UTF-8 bytes with the offsets at which each
text starts. Words and their hashes come from a few passes over that array,
so no Python string is made per word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text worked on at once. The arrays made from a block take some 70 times its size in every Python worker.
BLOCK_BYTES = 1 << 19

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(20240502).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_LOWER_LETTERS = _LETTERS[LOWER]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and each text's start; the last offset is the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of a batch's rows with about `size` bytes of text each, with their bytes and offsets.

    A longer text makes a block of its own: texts are never cut.
    """
    data, offsets = text_bytes(batch.column(column))
    start, rows = 0, batch.num_rows
    while start < rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    return _powers(max(BLOCK_BYTES * 2, 1 << int(size).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def prefix_hashes(data: np.ndarray, letters: np.ndarray = _LETTERS) -> np.ndarray:
    """Running polynomial hash; `span_hashes` takes the hash of any span from it."""
    out = np.zeros(data.size + 1, np.uint64)
    np.cumsum(letters[data] * powers(data.size + 1)[0][: data.size], out=out[1:])
    return out


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end): equal for equal bytes, wherever they stand."""
    return mix((running[ends] - running[starts]) * powers(running.size)[1][starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run without white space), and the first word of each text."""
    if not data.size:
        zero = np.zeros(0, np.int64)
        return zero, zero, np.zeros(offsets.size, np.int64)
    inside = np.ones(data.size + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(space[data], out=inside[1:-1])
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z taken as a-z, and the first word of each text."""
    starts, ends, first = word_spans(data, offsets, space)
    return span_hashes(prefix_hashes(data, _LOWER_LETTERS), starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `length` words, and the first run of each text.

    A text of fewer words is one shingle; a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - out_first[:-1], runs) + np.arange(out_first[-1])
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    total = np.zeros(at.size, np.uint64)
    for place in range(length):
        total += padded[at + place] * _PLACES[place]
    for text in np.flatnonzero((counts > 0) & (counts < length)):
        own = words[first[text] : first[text + 1]]
        total[out_first[text]] = (own * _PLACES[: own.size]).sum(dtype=np.uint64) + np.uint64(own.size)
    return mix(total), out_first
