"""Sharding by a weighted hash tree of regions, racks and shards.

Every document descends the tree. At each level all children draw a number
from a hash of the document's key and the child's name, scaled by the child's
weight, and the lowest draw wins. A child's share of documents is its share of
the weight, and a draw changes only when that child's own weight changes, so
documents move only into or out of subtrees whose weights changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.numbering import number_within
from salescast.llm.tables import read_table

SHARDS = 16


class Shard(NamedTuple):
    """A leaf of the tree: where the shard stands and its weight (0: takes nothing)."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 4, planned: int = SHARDS) -> list[Shard]:
    """`planned` shards of equal weight in full regions; each later shard opens a region of its own.

    A new region changes no other region's weight, so the documents that move
    all move into the new shard.
    """
    per_region = racks * shards_per_rack
    regions = -(-planned // per_region)
    return [
        Shard(i // per_region, i % per_region // shards_per_rack, i) if i < planned else Shard(regions + i - planned, 0, i)
        for i in range(shards)
    ]


class _Node(NamedTuple):
    place: int  # among all nodes of its level
    name: str  # the same in every tree that has the node
    weight: float


def _draw(key: Column, child: Column) -> Column:
    """An exponential draw of rate 1 for a document and a node."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform)


def _descend(key: Column, parents: list[list[_Node]], parent: Column) -> Column:
    """The child of `parent` with the lowest draw per unit of weight."""
    options = F.array(*[
        F.array(*[F.struct(F.lit(c.place).alias("place"), F.lit(c.name).alias("name"), F.lit(c.weight).alias("weight")) for c in children])
        for children in parents
    ])
    drawn = F.transform(F.get(options, parent), lambda c: F.struct((_draw(key, c) / c["weight"]).alias("draw"), c["place"].alias("place")))
    return F.array_min(drawn)["place"]


def shard_of(key: Column, tree: Iterable[Shard]) -> Column:
    """The shard that a key descends to. Null keys all go to one shard."""
    weights: dict[tuple[int, ...], float] = defaultdict(float)
    for region, rack, shard, weight in tree:
        if weight > 0:
            for path in ((region,), (region, rack), (region, rack, shard)):
                weights[path] += weight
    if not weights:
        raise ValueError("no shard has a positive weight")
    place, parents = F.lit(0), [()]
    for level in (1, 2, 3):
        paths = sorted(path for path in weights if len(path) == level)
        nodes = [_Node(path[-1] if level == 3 else i, "/".join(map(str, path)), weights[path]) for i, path in enumerate(paths)]
        place = _descend(key, [[n for n, path in zip(nodes, paths) if path[:-1] == parent] for parent in parents], place)
        parents = paths
    return place


def assign_shards(docs: DataFrame, tree: Iterable[Shard], key: str = "doc_id") -> DataFrame:
    """The documents with their `shard`; an input column of that name is replaced."""
    return docs.withColumn("shard", shard_of(F.col(key), tree))


def write_shards(docs: DataFrame, tree: Iterable[Shard], path: str, key: str = "doc_id") -> str:
    """Write the documents to a new folder with one subfolder per shard."""
    assign_shards(docs, tree, key).repartitionByRange("shard", key).write.partitionBy("shard").parquet(path)
    return path


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Each document's shard, its place there, and its shard if there were one more.

    The size is the text's UTF-8 bytes plus 1; a null text counts as empty. The
    text itself is never shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(rows, even_tree(shards)).withColumn("grown_shard", shard_of(F.col("doc_id"), even_tree(shards + 1)))
    return number_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
