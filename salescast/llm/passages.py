"""Passages that stand more than once in a corpus, to the byte, and texts without them.

A byte is removed if a string of 400 bytes that covers it also starts at
another place, in the same text or another. Comparing the strings at every
byte would move many times the corpus. Instead:

1. Every 400-byte string holds 337 strings of 64 bytes; the one with the lowest
   hash is its anchor. Equal strings have equal anchors, and neighbouring
   strings mostly share theirs, so there is one anchor in about 170 bytes.
2. The strings around an anchor that start up to 336 bytes before it form a
   range. If everything that the range covers stands elsewhere too, all its
   strings do; if even the part common to all of them stands nowhere else, none
   does. Only ranges between these cases are divided and looked at again, down
   to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.tables import read_table, settled, small
from salescast.llm.textarrays import blocks, prefix_hashes, span_hashes

LENGTH = 400
GRAM = 64
#: Offsets per range, from the whole range of an anchor down to one string.
WIDTHS = (LENGTH - GRAM + 1, 43, 6, 1)

_RANGES = "row long, first long, last long, core long, hull long"


def anchors(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Anchors of all strings of LENGTH bytes that lie within one text. `hashes`: of the GRAM bytes from each byte on."""
    reach = WIDTHS[0]
    if hashes.size < reach:
        return np.zeros(0, np.int64)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(hashes.size, dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: hashes.size - reach + 1], lowest[reach - width :])
    starts = np.arange(lowest.size)
    ends = offsets[np.searchsorted(offsets, starts, side="right")]
    found = (lowest[starts + LENGTH <= ends] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if found.size else found


def _hashed(rows: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray, offsets: np.ndarray, running: np.ndarray) -> pa.RecordBatch:
    """Ranges of strings that start at `first` to `last`, with the hashes of what all of them and any of them cover.

    Anchors close together have strings in common; a range counts once per text.
    """
    start, end = offsets[text], offsets[text + 1]
    some = np.maximum(first, start) <= np.minimum(last, end - LENGTH)
    text, first, last = np.unique(np.stack([text[some], first[some], last[some]]), axis=1)
    start, end = offsets[text], offsets[text + 1]
    core = span_hashes(running, last, first + LENGTH).view(np.int64)
    inside = (first >= start) & (last + LENGTH <= end)
    hull = np.zeros(first.size, np.int64)  # 0: reaches beyond the text
    hull[inside] = span_hashes(running, first[inside], last[inside] + LENGTH).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (rows[text], first - start, last - start, core, hull)], ["row", "first", "last", "core", "hull"])


def _first_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in blocks(batch):
            if data.size < LENGTH:
                continue
            running = prefix_hashes(data)
            places = np.arange(data.size - GRAM + 1)
            at = anchors(span_hashes(running, places, places + GRAM), offsets)
            text = np.searchsorted(offsets, at, side="right") - 1
            yield _hashed(part.column("row").to_numpy(), text, at - WIDTHS[0] + 1, at, offsets, running)


def _divided(width: int):
    """Divides the ranges of each text into ranges of `width` strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch):
                ranges = part.column("ranges")
                text = np.repeat(np.arange(part.num_rows), [len(r) for r in ranges])
                first, last = (np.asarray(x) + offsets[text] for x in ranges.flatten().flatten())
                count = (last - first) // width + 1
                which = np.repeat(np.arange(first.size), count)
                own = first[which] + (np.arange(which.size) - np.repeat(np.cumsum(count) - count, count)) * width
                yield _hashed(part.column("row").to_numpy(), text[which], own, np.minimum(own + width - 1, last[which]), offsets, prefix_hashes(data))

    return run


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans [start, end) of `row` that repeated strings cover; they may overlap. `docs` has row (a number) and text."""
    found, ranges = None, docs.mapInArrow(_first_ranges, _RANGES)
    for width in (*WIDTHS[1:], 0):
        ranges = settled(ranges)
        # What joins the ranges is settled first: then a passage that stands in very many texts can be split over tasks.
        again = settled(ranges.groupBy("core").agg(F.count("*").alias("m")).where("m > 1").select("core"))
        ranges = settled(ranges.join(again, "core"))
        whole = (F.col("hull") != 0) & (F.col("n") > 1)
        counts = ranges.groupBy("core", "hull").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one")).withColumn("whole", whole)
        cores = counts.groupBy("core").agg(F.bool_and("whole").alias("done"))
        kept = settled(counts.join(cores, "core").select("core", "hull", "one", "whole", "done"))
        judged = settled(ranges.join(kept.select("core", "hull", "whole"), ["core", "hull"]).select("row", "first", "last", "whole"))
        spans = judged.where("whole").select("row", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
        found = spans if found is None else found.unionByName(spans)
        if width:
            # Of each range that is settled, one stays for the others to be compared with.
            left = judged.where("NOT whole").select("row", "first", "last").unionByName(kept.where("whole AND NOT done").select("one.*"))
            open_ = left.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
            ranges = docs.join(small(settled(open_), "ranges"), "row").select("row", "text", "ranges").mapInArrow(_divided(width), _RANGES)
    return found


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row's doc_id with n_bytes, `removed` (merged byte spans) and `kept`, the bytes that stay.

    `docs` needs doc_id and text and is read several times. A null text is
    empty; texts under 400 bytes stay whole. A copy of a text of 400 bytes or
    more is removed whole, and so is the text: no occurrence stays.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select("row", "text")).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column("spans"):
                start, end = spans.values.flatten()
                merged.append([{"start": a, "end": b} for a, b in _merged(np.asarray(start), np.asarray(end))])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(merged, _SPANS)], ["row", "removed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch):
                kept = []
                for start, end, spans in zip(offsets, offsets[1:], part.column("removed").to_pylist()):
                    own = np.ones(end - start, bool)
                    for span in spans or ():
                        own[span["start"] : span["end"]] = False
                    kept.append(data[start:end][own].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), part.column("removed").cast(_SPANS), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
                )

    merged = settled(spans.mapInArrow(merge, "row long, removed array<struct<start:long,end:long>>"))
    kind = merged.schema["removed"].dataType
    schema = docs.select("doc_id").schema.add("n_bytes", "long").add("removed", kind).add("kept", "binary")
    return rows.join(small(merged, "removed"), "row", "left").select("doc_id", "text", "removed").mapInArrow(cut, schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of what stays."""
    removed = F.coalesce("removed", F.array().cast("array<struct<start:long,end:long>>"))
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
