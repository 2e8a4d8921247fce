"""Ranked full-text search for many queries at once: the best documents of all, found without scoring most.

Terms are runs of ASCII letters and digits and of characters beyond ASCII. A
first pass over the texts writes how often each document holds each term of the
queries. The second searches that index in blocks of documents. In every block,
each term has a highest impact, and pairs of terms that queries hold together
have a list of the documents with both, from which their highest joint impact
follows. It is mostly well below the sum of the two, as few documents are best
in both terms. A query then adds up its rare terms; once the bounds of its
remaining pairs can't lift a new document among the best any more, only the
documents found so far are scored further, and they too are dropped when out of reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.tables import read_table, settled
from salescast.llm.textarrays import blocks, text_bytes, word_hashes

BEST = 20
#: Queries searched together; their terms and weights are sent to every task.
QUERIES_PER_PASS = 5_000
#: One in so many documents is searched first: the scores found there are a floor for all others.
FIRST_SHARE = 64

_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

Best = tuple[np.ndarray, np.ndarray]  # scores and doc_ids


class Query(NamedTuple):
    """Distinct terms, rarest first, in pairs; the last may stand alone. `times`: how often each is in the query."""

    terms: list[tuple[int, ...]]
    times: list[tuple[int, ...]]


class Corpus(NamedTuple):
    """Weight of each term, number of documents with terms, and the number of all their terms."""

    weights: np.ndarray
    documents: int
    terms: int


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """The index: doc_id, n_terms (all terms of the text), and places in `vocabulary` with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                hashes, first = word_hashes(data, offsets, _GAP)
                place = np.minimum(np.searchsorted(vocabulary, hashes), vocabulary.size - 1)
                known = vocabulary[place] == hashes
                text = np.repeat(np.arange(rows.num_rows), np.diff(first))
                held, counts = np.unique(text[known] * vocabulary.size + place[known], return_counts=True)
                starts = pa.array(np.searchsorted(held, np.arange(rows.num_rows + 1) * vocabulary.size), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for x in (held % vocabulary.size, counts)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(first)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Block:
    """The documents of one batch by term, with the highest impacts of terms and of pairs of terms."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus, pairs: list[tuple[int, int]]):
        self.ids = batch.column("doc_id").to_numpy()
        lists = batch.column("terms")
        terms, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        docs = np.repeat(np.arange(self.ids.size), lists.value_lengths().to_numpy())
        length = 100 - 25 + 25 * batch.column("n_terms").to_numpy() * corpus.documents // corpus.terms
        impacts = corpus.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[docs]))
        order = np.argsort(terms, kind="stable")
        self._docs, self._impacts = docs[order], impacts[order]
        self._bounds = np.searchsorted(terms[order], np.arange(corpus.weights.size + 1))
        self.highest = [int(self.impacts(t).max(initial=0)) for t in range(corpus.weights.size)]
        self.joint = {pair: self._joint(*pair) for pair in pairs}

    def docs(self, term: int) -> np.ndarray:
        return self._docs[self._bounds[term] : self._bounds[term + 1]]

    def impacts(self, term: int) -> np.ndarray:
        return self._impacts[self._bounds[term] : self._bounds[term + 1]]

    def _joint(self, a: int, b: int) -> int:
        """Highest sum of both terms' impacts in any document, one with only one of them included."""
        _, at_a, at_b = np.intersect1d(self.docs(a), self.docs(b), assume_unique=True, return_indices=True)
        both = self.impacts(a)[at_a] + self.impacts(b)[at_b]
        return max(self.highest[a], self.highest[b], int(both.max(initial=0)))

    def bound(self, terms: tuple[int, ...], times: tuple[int, ...]) -> int:
        alone = sum(n * self.highest[t] for t, n in zip(terms, times))
        return alone if len(terms) == 1 else min(alone, max(times) * self.joint[terms])

    def search(self, query: Query, floor: int) -> Best:
        """Documents that score `floor` or more."""
        bounds = [self.bound(terms, times) for terms, times in zip(*query)]
        left, scores, among = sum(bounds), np.zeros(self.ids.size, np.int64), None
        for terms, times, bound in zip(*query, bounds):
            if among is not None or left < floor:
                among = np.flatnonzero(scores + left >= floor) if among is None else among[scores[among] + left >= floor]
                if not among.size:
                    break
            for term, n in zip(terms, times):
                docs, impacts = self.docs(term), self.impacts(term)
                if among is None:
                    scores[docs] += n * impacts
                elif docs.size:
                    at = np.minimum(np.searchsorted(docs, among), docs.size - 1)
                    scores[among] += np.where(docs[at] == among, n * impacts[at], 0)
            left -= bound
        found = np.flatnonzero(scores >= floor) if among is None else among[scores[among] >= floor]
        return scores[found], self.ids[found]


def _best(a: Best, b: Best, count: int) -> Best:
    scores, ids = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def _searched(index: DataFrame, queries: list[Query], corpus: Corpus, floors: np.ndarray, count: int) -> DataFrame:
    """The best documents of every query, as `query` (its number), rank, doc_id and score."""
    pairs = sorted({terms for query in queries for terms in query.terms if len(terms) == 2})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[Best] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            block = Block(batch, corpus, pairs)
            for i, query in enumerate(queries):
                floor = max(int(floors[i]), int(best[i][0][-1]) if best[i][0].size == count else 1)
                best[i] = _best(best[i], block.search(query, floor), count)
        number = np.repeat(np.arange(len(queries)), [scores.size for scores, _ in best])
        columns = [number, *(np.concatenate([b[side] for b in best]) for side in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    found = index.mapInArrow(run, "query long, doc_id long, score long")
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query", "rank", "doc_id", "score")


def _weighted(index: DataFrame, size: int) -> Corpus:
    """Counts over all documents, and each term's weight: the rarer, the higher."""
    documents, terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(size, np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one per query term
        held[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held]
    return Corpus(np.array(weights, np.int64), documents, max(terms, 1))


def _search_pass(docs: DataFrame, texts: list[str], count: int) -> DataFrame | None:
    hashes, first = word_hashes(*text_bytes(pa.array(texts, pa.string())), _GAP)
    vocabulary, places = np.unique(hashes, return_inverse=True)
    if not vocabulary.size:
        return None
    index = settled(term_counts(docs, vocabulary))
    corpus = _weighted(index, vocabulary.size)
    queries = []
    for a, b in zip(first, first[1:]):
        terms, times = np.unique(places[a:b], return_counts=True)
        order = np.lexsort((terms, -corpus.weights[terms]))
        terms, times = terms[order].tolist(), times[order].tolist()
        queries.append(Query(*[[tuple(x[i : i + 2]) for i in range(0, len(x), 2)] for x in (terms, times)]))
    named = index.where("doc_id IS NOT NULL AND size(terms) > 0")
    floors = np.ones(len(queries), np.int64)
    few = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
    for row in _searched(few, queries, corpus, floors, count).where(F.col("rank") == count).collect():  # one per query
        floors[row["query"]] = row["score"]
    return _searched(named, queries, corpus, floors, count)


def search(docs: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """The `count` best documents of every query: item_id, rank (from 1), doc_id and score.

    `docs` needs doc_id and text, `queries` item_id and text. Equal scores go
    by ascending doc_id; documents without a term of the query aren't returned, so a query
    may have fewer or none. Different texts under one item_id are one query. Null
    texts have no terms. Documents without a doc_id count for the weights, but aren't returned.
    """
    spark = docs.sparkSession
    asked = queries.where("text IS NOT NULL").groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    asked = settled(asked)
    passes = -(-asked.count() // QUERIES_PER_PASS)
    kind = queries.schema["item_id"].dataType
    found = []
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id").collect()
        best = _search_pass(docs, [r["text"] for r in rows], count)
        if best is not None:
            names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {kind.simpleString()}")
            found.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item, by the terms they share."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
