"""The filter audit against a plain count over every order of the filters. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from salescast.llm import filter_audit

ROWS = [
    (1, "same text", "en"), (2, "same text", "en"), (3, "same text", None), (3, "same text", None), (None, "same text", "en"),
    (4, None, "fr"), (5, "", "fr"), (6, " \n\t ", ""), (7, " ".join(f"w{i}" for i in range(200)), "en"),
    (8, " ".join(f"w{i}" for i in range(199)), "en"), (9, "LOUD " * 300, "en"), (10, "é" * 97 + "ABC", "fr"), (11, "é" * 96 + "ABCD", "fr"),
    (12, "a\x0bb\x0ca " * 80, "en"), (13, "costs 5 $", "en"), (14, " ".join(f"w{i}" for i in range(200)), "de"), (15, "a b " * 250, "de"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (7, 1, 0), (9, 0, 1), (13, 0, 0), (14, 1, 1), (99, 1, 1)]


def fails_of(rows):
    for doc_id, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        again = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), again]
        yield doc_id, part or "", "".join(letter for letter, failed in zip("ABCDE", tests) if failed)


def counted(failed, labels):
    known, out, shapley = {i: (q, t) for i, q, t in labels}, defaultdict(lambda: [0] * 6), defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for doc_id, part, fails in failed:
            gone = False
            for step, letter in enumerate(order, 1):
                row, hit = out[part, order, step], letter in fails
                removed = hit and not gone
                row[2] += hit and gone
                gone |= hit
                row[0] += not gone
                row[1] += removed
                row[3] += fails == letter
                row[4] += removed and known.get(doc_id, (0, 0))[0] == 1
                row[5] += removed and known.get(doc_id, (0, 0))[1] == 1
                shapley[part, letter] += removed
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def audit(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").fillna("", ["part"])
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return filter_audit.interactions(filter_audit.failed_filters(docs).join(marks, "doc_id", "left"), "ABCDE")


def test_every_order_equals_a_plain_count(spark):
    found = {tuple(r[:3]): tuple(r[3:]) for r in audit(spark, ROWS, LABELS).collect()}
    assert found == counted(list(fails_of(ROWS)), LABELS)


def test_whole_table_equals_a_plain_count(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.document_filter_audit(spark, odd_dir).collect()}
    assert found == counted(list(fails_of(docs)), labels)


def test_no_documents_and_clashing_columns(spark):
    assert audit(spark, [], LABELS).collect() == []
    docs = spark.createDataFrame([(1, "x", "a", "b"), (2, "x", "c", "d")], "doc_id long, text string, fails string, hash string")
    assert sorted(tuple(r) for r in filter_audit.failed_filters(docs).collect()) == [(1, "A"), (2, "AE")]


def test_a_full_bloom_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "MOST_CELLS", 1 << 15)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 15_000).cast("string").alias("text"))
    assert filter_audit.failed_filters(docs).where("fails LIKE '%E'").agg(F.count("*"), F.min("doc_id")).first()[:] == (5_000, 15_000)
