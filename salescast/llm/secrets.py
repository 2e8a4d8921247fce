"""Secrets in texts: patterns, and a linear-chain conditional random field for what patterns miss.

The field labels every word as the beginning, the inside or the outside of a
secret. It sees a word's shape, the words around it and what kind of file it
stands in, and learns from the words that the patterns mark. Viterbi decoding
finds the best labelling of the whole text; spans that overlap no pattern's
match are added to the patterns' spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.tables import read_table
from salescast.llm.textarrays import _LOWER_LETTERS, blocks, prefix_hashes, span_hashes, word_spans

#: Documents that the field learns from, taken by a hash of their id.
SAMPLE = 20_000
#: Windows of words to learn from at most, taken by a hash of their features.
WINDOWS = 30_000
KINDS = ("assign", "access", "hex", "learnt")
SPANS = "array<struct<kind:string,start:long,end:long>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

OUTSIDE, BEGIN, INSIDE = range(3)
_BUCKETS = 1 << 12  # for the hash of a neighbouring word
_WINDOW = 24


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the patterns' matches, in characters, sorted."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    features: np.ndarray  # words x features, each a row of the weights


def _class_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, member: np.ndarray) -> np.ndarray:
    running = np.zeros(data.size + 1, np.int32)
    np.cumsum(member, out=running[1:])
    return running[ends] - running[starts]


_DIGIT, _UPPER, _LOWER = ((np.arange(256) >= a) & (np.arange(256) <= b) for a, b in ((48, 57), (65, 90), (97, 122)))
_CLASS = (_DIGIT * 1 + _UPPER * 2 + _LOWER * 3).astype(np.uint8)
_CLASS[128:] = 3
_SHAPES = 8 * 16
_CHANGES = 8 * 8
_FILES = 16
FEATURES = _SHAPES + _CHANGES + _FILES + 3 * _BUCKETS + 1
_PADDING = FEATURES - 1  # what stands after the end of a text shorter than a window


def describe(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of all texts with their features."""
    starts, ends, first = word_spans(data, offsets)
    if not starts.size:
        return Words(starts, ends, first, np.zeros((0, 6), np.int32))
    kinds = _CLASS[data]
    length = ends - starts
    digits, upper, lower = (_class_counts(data, starts, ends, kinds == k) for k in (1, 2, 3))
    signs = length - digits - upper - lower
    changed = np.zeros(data.size, bool)
    changed[1:] = kinds[1:] != kinds[:-1]
    changes = _class_counts(data, np.minimum(starts + 1, ends), ends, changed)
    size = np.minimum(np.log2(length).astype(np.int64), 7)
    shape = size * 16 + (digits > 0) * 8 + (upper > 0) * 4 + (lower > 0) * 2 + (signs > 1)
    mixture = np.minimum(changes, 7) * 8 + np.minimum(digits * 8 // length, 7)
    # What kind of file the word stands in: how many digits and how many signs its text has per character.
    text = np.repeat(np.arange(first.size - 1), np.diff(first))
    chars = np.maximum(np.diff(offsets), 1)
    shares = [np.minimum(np.bincount(text, n, first.size - 1) * 25 / chars, 3).astype(np.int64) for n in (digits, signs)]
    hashes = span_hashes(prefix_hashes(data, _LOWER_LETTERS), starts, ends) % np.uint64(_BUCKETS - 1) + np.uint64(1)
    hashes = hashes.astype(np.int64)
    before, after, second = (np.zeros(starts.size, np.int64) for _ in range(3))
    before[1:] = np.where(text[1:] == text[:-1], hashes[:-1], 0)
    after[:-1] = np.where(text[1:] == text[:-1], hashes[1:], 0)
    second[2:] = np.where(text[2:] == text[:-2], hashes[:-2], 0)
    base = np.cumsum([0, _SHAPES, _CHANGES, _FILES, _BUCKETS, _BUCKETS])
    columns = [shape, mixture, (shares[0] * 4 + shares[1])[text], before, after, second]
    return Words(starts, ends, first, np.column_stack([c + b for c, b in zip(columns, base)]).astype(np.int32))


class Field(NamedTuple):
    weights: np.ndarray  # features x labels
    moves: np.ndarray  # from label x to label


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 120, rate: float = 0.1) -> Field:
    """Most likely field for windows of words (windows x words x features), with what is outside on both sides."""
    weights, moves = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    if not len(features):
        weights[:_SHAPES, OUTSIDE] = 20  # nothing learnt: everything is outside
        return Field(weights, moves)
    used, place = np.unique(features, return_inverse=True)
    place = place.reshape(features.shape)
    own, squares, move_squares = np.zeros((used.size, 3)), np.full((used.size, 3), 1e-8), np.full((3, 3), 1e-8)
    truth = np.eye(3)[labels]
    edged = np.pad(labels, ((0, 0), (1, 1)))
    true_moves = np.zeros((3, 3))
    np.add.at(true_moves, (edged[:, :-1], edged[:, 1:]), 1)
    count, length = labels.shape
    for _ in range(steps):
        chance = own[place].sum(2)
        chance = np.exp(chance - chance.max(2, keepdims=True))
        move = np.exp(moves)
        ahead, behind = np.empty((length, count, 3)), np.empty((length, count, 3))
        ahead[0] = move[OUTSIDE] * chance[:, 0]
        ahead[0] /= ahead[0].sum(1, keepdims=True)
        for t in range(1, length):
            ahead[t] = ahead[t - 1] @ move * chance[:, t]
            ahead[t] /= ahead[t].sum(1, keepdims=True)
        behind[-1] = move[:, OUTSIDE]
        for t in range(length - 2, -1, -1):
            behind[t] = (behind[t + 1] * chance[:, t + 1]) @ move.T
            behind[t] /= behind[t].sum(1, keepdims=True)
        sure = ahead * behind
        sure /= sure.sum(2, keepdims=True)
        expected = np.zeros((3, 3))
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] * move * (chance[:, t] * behind[t])[:, None]
            expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        expected[OUTSIDE] += sure[0].sum(0)
        expected[:, OUTSIDE] += sure[-1].sum(0)
        error = (truth - sure.transpose(1, 0, 2)).reshape(-1, 3)
        flat = place.reshape(-1, place.shape[2])
        slope = sum(np.column_stack([np.bincount(flat[:, f], error[:, k], used.size) for k in range(3)]) for f in range(flat.shape[1])) - 0.05 * own
        squares += slope**2
        own += rate * slope / np.sqrt(squares)
        slope = true_moves - expected - 0.05 * moves
        move_squares += slope**2
        moves = moves + rate * slope / np.sqrt(move_squares)
    weights[used] = own
    return Field(weights, moves)


def decode(features: np.ndarray, first: np.ndarray, field: Field) -> np.ndarray:
    """The best labels of all texts' words, by Viterbi.

    Where "outside" leads by more than any move between labels can make up
    for, it is part of the best labelling, and the words on either side don't
    depend on each other. Only the runs between such words are searched.
    """
    score = field.weights[features[:, 0]]
    for column in range(1, features.shape[1]):
        score = score + field.weights[features[:, column]]
    labels = np.zeros(len(features), np.int8)
    margin = 2 * (field.moves.max() - field.moves.min())
    open_ = np.flatnonzero(score[:, OUTSIDE] - score[:, BEGIN:].max(1) <= margin)
    if not open_.size:
        return labels
    opens = np.zeros(len(features) + 1, bool)
    opens[first] = True
    heads = np.flatnonzero(np.concatenate([[True], np.diff(open_) > 1]) | opens[open_])
    lengths = np.diff(np.append(heads, open_.size))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = open_[heads[order]], lengths[order]
    best = field.moves[OUTSIDE] + score[starts]
    came = []
    for t in range(1, int(lengths[0])):
        active = int(np.searchsorted(-lengths, -t, side="left"))  # runs longer than t
        paths = best[:active, :, None] + field.moves
        came.append(paths.argmax(1).astype(np.int8))
        best[:active] = paths.max(1) + score[starts[:active] + t]
    now = (best + field.moves[:, OUTSIDE]).argmax(1)
    for t in range(int(lengths[0]) - 1, -1, -1):
        active = int(np.searchsorted(-lengths, -t, side="left"))
        labels[starts[:active] + t] = now[:active]
        if t:
            now[:active] = came[t - 1][np.arange(active), now[:active]]
    return labels


def _learnt_spans(data: np.ndarray, words: Words, labels: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Byte spans of the labelled secrets by text, without the signs around them."""
    found: dict[int, list[tuple[int, int]]] = {}
    marked = np.flatnonzero(labels)
    texts = np.searchsorted(words.first, marked, side="right") - 1
    last = (-2, -1)
    for word, text in zip(marked.tolist(), texts.tolist()):
        start, end = int(words.starts[word]), int(words.ends[word])
        if labels[word] == INSIDE and last == (word - 1, text):
            found[text][-1] = (found[text][-1][0], end)
        else:
            found.setdefault(text, []).append((start, end))
        last = (word, text)
    edge = b"\"'`.,;:!?()[]{}<>"
    out = {}
    for text, spans in found.items():
        for start, end in spans:
            while start < end and data[end - 1] in edge:
                end -= 1
            while start < end and data[start] in edge:
                start += 1
            if start < end:
                out.setdefault(text, []).append((start, end))
    return out


def text_spans(data: np.ndarray, offsets: np.ndarray, field: Field) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of all secrets of each text, in characters, sorted."""
    words = describe(data, offsets)
    learnt = _learnt_spans(data, words, decode(words.features, words.first, field)) if len(words.features) else {}
    out = []
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        raw = data[a:b].tobytes()
        spans = pattern_spans(raw.decode())
        if i in learnt:
            chars = [(len(raw[: s - a].decode()), len(raw[: e - a].decode())) for s, e in learnt[i]]
            spans = sorted(spans + [(s, 3, e) for s, e in chars if not any(s < end and start < e for start, _, end in spans)])
        out.append(spans)
    return out


def learn(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """Fit the field to the patterns' spans in at most `sample` documents.

    From each text come windows of 24 words: around every word at which a
    secret begins, and one elsewhere from every fourth text. A shorter text is one
    window, filled up. At most WINDOWS different windows are learnt from, which bounds what the driver fits.
    """
    chosen = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
    texts = docs.join(F.broadcast(chosen), "doc_id").select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch):
                words, windows = describe(data, offsets), []
                labels = np.zeros(len(words.features), np.int8)
                for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                    low, high = words.first[i], words.first[i + 1]
                    raw = data[a:b].tobytes().decode()
                    centres = [low + (high - low) // 2] if i % 4 == 0 else []
                    for start, _, end in pattern_spans(raw):
                        s, e = a + len(raw[:start].encode()), a + len(raw[:end].encode())
                        one = low + np.searchsorted(words.ends[low:high], s, side="right")
                        to = low + np.searchsorted(words.starts[low:high], e, side="left")
                        if not labels[one]:
                            labels[one:to] = INSIDE
                            labels[one] = BEGIN
                            centres.append(one)
                    windows += [(w := max(low, min(c - _WINDOW // 2, high - _WINDOW)), min(w + _WINDOW, high)) for c in centres if high > low]
                own = []
                for a, b in windows:
                    features = np.full((_WINDOW, words.features.shape[1]), _PADDING, "<i4")
                    features[: b - a] = words.features[a:b]
                    own.append((features.tobytes(), labels[a:b].tobytes().ljust(_WINDOW, bytes([OUTSIDE]))))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in own], pa.binary()) for i in (0, 1)], ["features", "labels"])

    found = texts.mapInArrow(run, "features binary, labels binary").distinct().orderBy(F.xxhash64("features"), "labels").limit(WINDOWS).toArrow()
    features = np.frombuffer(b"".join(found.column("features").to_pylist()), "<i4").reshape(found.num_rows, _WINDOW, -1) if found.num_rows else np.zeros((0, _WINDOW, 6), int)
    labels = np.frombuffer(b"".join(found.column("labels").to_pylist()), np.int8).reshape(found.num_rows, _WINDOW)
    return fit(features, labels)


def secret_spans(text: Column, field: Field) -> Column:
    """All secrets of a text: kind, start and end in characters, by start. None for a null or empty text."""

    @F.arrow_udf(SPANS)
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            rows = []
            for _, data, offsets in blocks(pa.RecordBatch.from_arrays([texts], ["text"])):
                rows += text_spans(data, offsets, field)
            yield pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans] for spans in rows], _SPANS)

    return run(text)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def redact(text: Column, field: Field, mark: str = "[secret]") -> Column:
    """The text with `mark` in place of every secret; overlapping secrets get one mark. Null stays null."""

    @F.arrow_udf("string")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            rows = []
            for own, data, offsets in blocks(pa.RecordBatch.from_arrays([texts], ["text"])):
                for value, spans in zip(own.column("text"), text_spans(data, offsets, field)):
                    if not spans:
                        rows.append(value.as_py())
                        continue
                    whole, parts_, at = value.as_py(), [], 0
                    for start, _, end in spans:
                        if start >= at:
                            parts_ += [whole[at:start], mark]
                        at = max(at, end)
                    rows.append("".join([*parts_, whole[at:]]))
            yield pa.array(rows, pa.string())

    return run(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), learn(docs)).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("found", lambda s: s["kind"] != "learnt")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(patterns), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
