"""How the filters of a corpus work together: what each one removes, in every order in which they can run.

Each document gets the letters of the filters that it fails. Once documents
are counted by these letters, what any order of the filters removes at any step
follows from the counts alone, so the texts are judged once and not once per order.

Finding repeated texts would shuffle every text. A counting Bloom filter over
hashes of the texts goes first: a text with a cell of its own is unique for
certain. Only the others are compared in full, to find the smallest doc_id of each text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.tables import read_table, settled

#: Cells of the Bloom filter per document, and at most (a bit each where the filter is sent to the executors).
#: Beyond about 100 million documents more texts are compared in full; the result stays the same.
CELLS_PER_DOCUMENT, MOST_CELLS = 16, 1 << 30
#: Bits of a hash at which its cells start.
CELL_SHIFTS = (0, 17, 34)
_BITMAP = 32_768  # positions in one of Spark's bitmaps


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\t-\\r]+"), "")


#: When a text fails a filter.
RULES: Mapping[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(_words(text)) < 200,
    "B": lambda text: 100 * F.size(F.array_distinct(_words(text))) < 50 * F.size(_words(text)),
    "C": lambda text: 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
    "D": lambda text: text.rlike("[#$%&*|]"),
}
#: The filter against texts that stand under a smaller doc_id too.
REPEATED = "E"


def _cells(count: int) -> int:
    return min(MOST_CELLS, max(_BITMAP, 1 << (CELLS_PER_DOCUMENT * count).bit_length()))


def crowded_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """One bit per cell of the counting Bloom filter: 1 where more than one entry of `hash` fell.

    Every task counts its own cells first, so a text repeated any number of
    times adds a few counts per task.
    """
    placed = hashes.select(F.explode(F.array(*[F.shiftrightunsigned("hash", s).bitwiseAND(cells - 1) for s in CELL_SHIFTS])).alias("cell"))
    crowded = placed.groupBy("cell").count().where("count > 1")
    place = (F.col("cell") % _BITMAP).alias("place")
    maps = crowded.select(F.floor(F.col("cell") / _BITMAP).alias("map"), place).groupBy("map").agg(F.bitmap_construct_agg("place").alias("bits"))
    out = np.zeros((cells // _BITMAP, _BITMAP // 8), np.uint8)
    for row in maps.collect():  # cells / 8 bytes at most
        out[row["map"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def may_repeat(hash_: Column, crowded: np.ndarray, spark: SparkSession) -> Column:
    """False for a hash that stands only once for certain."""
    sent = spark.sparkContext.broadcast(crowded)

    @F.pandas_udf("boolean")
    def run(hashes: pd.Series) -> pd.Series:
        bits, own = sent.value, hashes.to_numpy().view(np.uint64)
        found = np.ones(own.size, bool)
        for shift in CELL_SHIFTS:
            cell = (own >> np.uint64(shift)) & np.uint64(8 * bits.size - 1)
            found &= (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return pd.Series(found)

    return run(hash_)


def failed_filters(docs: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = RULES) -> DataFrame:
    """The docs' columns but for the text, and `fails`: the letters of the filters that a document fails.

    `docs` needs doc_id and text; a null text is empty. The filter REPEATED
    fails where a smaller doc_id has the same text. Rows that are equal, and rows
    without a doc_id, don't fail it because of one another.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    texts = docs.withColumn("text", text)
    letters = F.concat(*[F.when(rule(F.col("text")), letter).otherwise("") for letter, rule in rules.items()])
    judged = settled(texts.select(*[c for c in docs.columns if c not in ("text", "fails", "hash")], letters.alias("fails"), F.xxhash64("text").alias("hash")))
    crowded = crowded_cells(judged, _cells(judged.count()))
    again = texts.select("doc_id", "text", F.xxhash64("text").alias("hash")).where(may_repeat(F.col("hash"), crowded, spark))
    firsts = again.groupBy("text", "hash").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "hash", F.lit(True).alias("_first"))
    repeated = may_repeat(F.col("hash"), crowded, spark) & F.col("_first").isNull() & F.col("doc_id").isNotNull()
    joined = judged.join(firsts, ["doc_id", "hash"], "left")
    return joined.withColumn("fails", F.concat("fails", F.when(repeated, REPEATED).otherwise(""))).drop("hash", "_first")


def interactions(failed: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of every order, for each `part` of the documents.

    `failed` has one row per document with part, fails, quality and toxic. Documents
    are counted per step as kept (after it), removed (by it), redundant (they
    fail its filter but went earlier), unique_fails (they fail no other filter),
    good_lost and toxic_lost (removed ones of quality 1, or toxic 1). shapley
    sums what the step's filter removes over all orders.
    """
    counts = failed.groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    orders = ["".join(p) for p in permutations(letters)]
    steps = (
        counts.withColumn("filter_order", F.explode(F.lit(orders)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("earlier", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    )
    fails = F.contains("fails", "filter")
    stood = F.call_function("translate", "earlier", "fails", F.lit("")) == F.col("earlier")
    total = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")
    share = (F.lit(len(orders)) * F.col("n") / F.length("fails")).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(stood & ~fails).alias("kept"),
        total(stood & fails).alias("removed"),
        total(~stood & fails).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(stood & fails, "good").alias("good_lost"),
        total(stood & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interplay of all filters over the folder's documents, per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return interactions(failed_filters(docs).join(labels, "doc_id", "left"), "".join(RULES) + REPEATED)
