"""The conditional random field on short texts: it finds secrets that no pattern describes. All secrets are made up for the tests."""

from __future__ import annotations

import random
import string
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from salescast.llm import secrets, textarrays

DOCS = "doc_id long, text string"


def key(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_letters + string.digits, k=24))


def test_short_texts_teach_the_field(spark):
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choices("set the host name and port of this server before you start it again".split(), k=6))
    docs = [(i, f"{plain()} config password= {key(rng)} {plain()}" if i % 2 else f"{plain()} config file {plain()}") for i in range(400)]
    field = secrets.learn(spark.createDataFrame(docs, DOCS))
    hidden = [(1000 + i, f"{plain()} config passphrase= {key(rng)} {plain()}") for i in range(40)]
    clean = [(2000 + i, f"{plain()} config file {plain()}") for i in range(40)]
    rows = spark.createDataFrame([*hidden, *clean, (3000, None), (3001, "")], DOCS)
    found = {r["doc_id"]: r["found"] or [] for r in rows.select("doc_id", secrets.secret_spans(F.col("text"), field).alias("found")).collect()}
    texts = dict(hidden)
    caught = [i for i, text in hidden if any(text.split("= ")[1].split()[0] in texts[i][s["start"] : s["end"]] for s in found[i])]
    assert len(caught) >= 36 and all(s["kind"] == "learnt" for i in caught for s in found[i])
    assert sum(bool(found[i]) for i, _ in clean) == 0 and not found[3000] and not found[3001]


def test_the_number_of_windows_is_bounded(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(secrets, "WINDOWS", 7)
    monkeypatch.setattr(secrets, "fit", lambda features, labels: seen.append((features.shape[:2], labels.shape)))
    rng = random.Random(7)
    secrets.learn(spark.createDataFrame([(i, f"token: {key(rng)} " * 5) for i in range(30)], DOCS))
    assert seen == [((7, 24), (7, 24))]


def test_large_batches_take_little_memory():
    """A batch of 6 MB of text is worked on in parts, so that memory doesn't follow from the batch's size."""
    rng = random.Random(7)
    text = " ".join("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(1000))
    batch = pa.RecordBatch.from_arrays([pa.array([text] * 1000)], ["text"])
    field = secrets.fit(np.zeros((0, 24, 6), int), np.zeros((0, 24), int))
    textarrays._powers.cache_clear()
    tracemalloc.start()
    try:
        found = [spans for _, data, offsets in textarrays.blocks(batch) for spans in secrets.text_spans(data, offsets, field)]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [[]] * 1000 and most < 80e6
