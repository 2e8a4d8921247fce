"""Benchmark items among numbers: copies are found, other tables of numbers are left alone. All texts are made up for the tests."""

from __future__ import annotations

import random
import time

from salescast.llm import decontamination

DOCS = "doc_id long, text string"


def leaked(spark, texts: list[str], *items: str) -> list[tuple[int, int, bool]]:
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r["doc_id"], r["item_id"], r["changed"]) for r in found.collect())


def numbers(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(str(rng.randint(10, 9999)) for _ in range(count))


def test_tables_of_numbers(spark):
    item, mixed = numbers(1, 50), "add these up " + numbers(2, 20)
    texts = [f"so {item} there", numbers(3, 30), f"well {mixed}", "add these up " + numbers(4, 20), item.replace(" ", " and ")]
    assert leaked(spark, texts, item, mixed) == [(0, 0, False), (2, 1, False)]


def test_long_tables_take_no_longer_than_texts(spark):
    texts = [numbers(5, 2000), "7 " * 2000, numbers(6, 900) + " " + numbers(7, 200) + " 5"]
    leaked(spark, ["warm up"], "a b c")
    start = time.time()
    assert leaked(spark, texts, numbers(7, 200), "7 " * 200) == [(1, 1, False), (2, 0, False)]
    assert time.time() - start < 40


def test_long_runs_of_values_are_judged_whole(spark):
    """A name is filled in differently right before and long after a run of 150 numbers that doesn't belong to the item."""
    item = "the old mill of Anna stands by the river where Anna and her brother grind the corn of the whole valley"
    other = item.replace("Anna", "Berta")
    assert leaked(spark, [other + " " + numbers(8, 150), item + " " + numbers(9, 150), item.replace("Anna", "Berta", 1)], item) == [(0, 0, True), (1, 0, False)]


def test_a_copy_after_its_own_beginning(spark):
    item = "seven boats leave the harbour at dawn and each of them carries nine barrels of salted fish to the island"
    assert leaked(spark, ["seven boats leave the harbour at dawn. Later: " + item, item + " " + item], item) == [(0, 0, False), (1, 0, False)]
