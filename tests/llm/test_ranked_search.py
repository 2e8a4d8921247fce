"""Ranked search against scoring every document for every query. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salescast.llm import ranked_search


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def scored(docs, items, count=20):
    """Every document's score for every item, the best first."""
    terms = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    held = Counter(t for _, own in terms for t in own)
    n, total = sum(bool(own) for _, own in terms), sum(sum(own.values()) for _, own in terms)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in held.items()}
    out = []
    for item_id, text in items:
        found = []
        for doc_id, own in terms:
            m = 75 + 25 * sum(own.values()) * n // max(total, 1)
            score = sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms_of(text) if t in own)
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:count], 1)]
    return sorted(out)


def searched(spark, docs, items, count=20):
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), count)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("count", [3, 20])
def test_search_equals_scoring_everything(spark, count):
    rng, words = random.Random(2), [f"w{i}" for i in range(60)]
    common = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, common, k=rng.randint(1, 90)))) for i in range(900)]
    docs += [(2000 + i, docs[7][1]) for i in range(40)]  # many equal scores
    docs += [(3000, None), (3001, ""), (3002, " .,! "), (3003, "É日本-w1,W2"), (3003, "É日本-w1,W2"), (None, "w1 w2"), (3004, "w5 " * 9000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)]
    items += [(50, None), (51, ""), (52, "unknown"), (53, "É日本 w1 w1 W1"), (54, docs[7][1])]
    assert searched(spark, docs, items, count) == scored(docs, items, count)


def test_queries_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", 2)
    docs, items = [(i, f"a{i % 5} b{i % 3}") for i in range(30)], [(i, f"a{i} b{i}") for i in range(7)]
    assert searched(spark, docs, items) == scored(docs, items)


def test_whole_tables(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    table = {}
    for item_id, text in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect():
        if text is not None:
            table.setdefault(item_id, set()).add(text)
    items = [(item_id, "\n".join(sorted(texts))) for item_id, texts in table.items()]
    found = sorted(tuple(r) for r in ranked_search.benchmark_search(spark, odd_dir).collect())
    assert found == scored(docs, items)


def test_nothing_to_search(spark):
    assert searched(spark, [], [(1, "a")]) == searched(spark, [(1, "a")], []) == searched(spark, [(1, "a")], [(1, "?")]) == []


def test_pair_bounds_are_tighter_and_hold():
    rng = np.random.default_rng(3)
    terms = [sorted(rng.choice(8, rng.integers(1, 6), replace=False).tolist()) for _ in range(200)]
    counts = [rng.integers(1, 9, len(t)).tolist() for t in terms]
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array([sum(c) for c in counts]), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])
    pairs = [(a, b) for a in range(8) for b in range(a)]
    block = ranked_search.Block(batch, ranked_search.Corpus(np.arange(500, 1300, 100), 200, 2000), pairs)
    for a, b in pairs:
        scores, _ = block.search(ranked_search.Query([(a,), (b,)], [(1,), (1,)]), 1)
        assert scores.max() == block.bound((a, b), (1, 1)) <= block.highest[a] + block.highest[b]
    assert any(block.bound(p, (1, 1)) < block.highest[p[0]] + block.highest[p[1]] for p in pairs)
