"""The corpus pipeline, stage by stage, on a folder with enough labels to learn what is toxic."""

from __future__ import annotations

import corpus_pipeline
from salescast.llm import secrets, toxicity


def test_every_stage_takes_effect(spark, sf_mid):
    documents = docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    items = [r["text"] for r in spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect()]
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{sf_mid}/labels.parquet").where("toxic = 1").collect()}
    kept = [{r["doc_id"]: r["text"] for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_mid).checkpoint()
        assert docs.columns == documents.columns, name
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    start, clean, single, unleaked, redacted = kept
    # About one document in twenty is labelled toxic at random. Those stay, but none that holds a word of the lexicon.
    lexicon = toxicity.learn(documents, spark.read.parquet(f"{sf_mid}/labels.parquet"))
    assert lexicon.weights and not [i for i in toxic & set(clean) if any(word.startswith(tuple(lexicon.weights)) for word in toxicity.fold(clean[i]).split())]
    assert len(toxic & set(clean)) < len(toxic & set(start)) / 2 and len(start) - len(clean) <= 2 * len(toxic & set(start)) + 20
    assert len(set(single.values())) == len(single) and set(clean.values()) >= set(single.values())
    held = {i for i, text in single.items() if any(item in text for item in items)}
    assert not held & set(unleaked) and len(unleaked) >= 0.9 * (len(single) - len(held))
    assert redacted.keys() == unleaked.keys() and not any(secrets.pattern_spans(text) for text in redacted.values())

    name, pack = corpus_pipeline.STAGES[-1]
    pieces = pack(spark, docs, sf_mid).collect()
    assert {p["doc_id"] for p in pieces} == set(redacted) and all(p["offset"] + p["length"] <= 2048 for p in pieces)
