"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on everything its predecessor
kept, and returns a DataFrame; `run` writes each result as Parquet and starts
the next stage from the written table, so a stop costs one stage. All stages but
the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm import decontamination, duplicates, packing, secrets, toxicity
from salescast.llm.tables import read_table, settled
from salescast.sources.storage import fresh_dir, write_once


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score below 0.5 for toxicity, learnt from the folder's labels."""
    lexicon = toxicity.learn(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.

    Rows that share a doc_id are one document: it stays if one of its texts
    stands for its group, and equal rows stay once. Rows without a doc_id stay.
    """
    found = duplicates.near_duplicates(docs.select("doc_id", "text"))
    ids = settled(found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.bool_or("kept").alias("_kept"), F.count("*").alias("_rows")))
    stays = docs.join(ids.where("NOT _kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = ids.where("_kept AND _rows > 1").select("doc_id")
    if not repeated.take(1):
        return stays
    again = stays.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return stays.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(again)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, be it with other numbers, names or units."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret and n_chars of the new text."""
    clean = docs.withColumn("text", secrets.redact(F.col("text"), secrets.learn(docs.select("doc_id", "text"))))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2048 tokens.

    The tokenizer file is read from the folder in the environment's TOKENIZER_DIR.
    """
    return packing.pack(settled(packing.tokenised_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; the result is the last stage's table."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_once(stage(spark, docs, data_dir), f"{folder}/{name}"))
    return docs
