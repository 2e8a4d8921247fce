"""Groups of near-duplicate documents, found with MinHash bands and odd sketches.

Two documents are linked if the sets of their word shingles have a Jaccard
similarity of at least 80 %; a group is what links connect. The steps:

1. Equal sets become one node, so copies cost nothing from here on.
2. 240 MinHash samples per node give 40 bands, and an odd sketch: each sample
   flips one of 512 bits, so that the bits in which two sketches differ tell how
   many samples do, most precisely where sets are alike.
3. Nodes that share a band are compared by sketch with a hub of the band, and
   only nodes unlike the hub with the next. That is enough to bring every pair
   that could be linked into one cluster, since distances between sets obey the
   triangle inequality.
4. Within a cluster the links are confirmed on the full sets. A large cluster is
   dealt out in blocks, every pair of blocks to one task.

A pair at exactly 80 % shares no band with a chance of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.components import components
from salescast.llm.fingerprints import signatures
from salescast.llm.tables import read_table, settled
from salescast.llm.textarrays import blocks, mix, shingle_hashes, word_hashes

WORDS = 5
PERCENT = 80
BANDS = 40
ROWS = 6
SKETCH_BITS = 512
SAMPLES = BANDS * ROWS
#: Estimated similarity to a band's hub from which a node joins the hub's cluster, and up to which it may
#: still be linked to a node that doesn't. Linked nodes differ by 0.2; 0.1 is left for errors of the estimate.
JOINS, STRAYS = 0.4, 0.7
#: Nodes of a band that one task compares with each other.
BAND_NODES = 20_000
#: Shingles of a cluster that one block of it holds.
BLOCK_SHINGLES = 2_000_000

_SKETCHED = "doc_id long, n_shingles long, node long, bands array<long>, sketch array<long>"


def odd_sketches(signature: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash samples, as rows of 64-bit integers."""
    places = np.arange(signature.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = (mix(signature.astype(np.uint64) + places) % np.uint64(SKETCH_BITS)).astype(np.int64)
    cells = bits + np.arange(len(bits))[:, None] * SKETCH_BITS
    odd = np.bincount(cells.ravel(), minlength=len(bits) * SKETCH_BITS).reshape(-1, SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def sketch_similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two nodes from their odd sketches."""
    differ = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return 1 + SKETCH_BITS / (4 * SAMPLES) * F.log(F.greatest(1 - 2 * differ / SKETCH_BITS, F.lit(1e-3)))


def _sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    hashes, first = shingle_hashes(*word_hashes(data, offsets), words)
    return [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]


def set_nodes(sets: list[np.ndarray]) -> np.ndarray:
    """One number per set, equal for equal sets."""
    return np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """Each row's number of distinct shingles, node, bands and odd sketch; without shingles the last three are null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = mix(np.arange(1, ROWS + 1, dtype=np.uint64))
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                sets = _sets(data, offsets, words)
                sizes = np.array([s.size for s in sets])
                signature = signatures(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]), SAMPLES)
                bands = (signature.astype(np.uint64).reshape(len(sets), BANDS, ROWS) * places).sum(2, dtype=np.uint64)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                empty = sizes == 0
                lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel(), mask=pa.array(empty)) for x in (bands, odd_sketches(signature))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes), pa.array(set_nodes(sets), mask=empty), *lists],
                    ["doc_id", "n_shingles", "node", "bands", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SKETCHED)


def _compared(sketches: np.ndarray, hub: int) -> np.ndarray:
    """Estimated similarity of all sketches (rows of 64-bit integers) to one of them."""
    differ = np.bitwise_count(sketches ^ sketches[hub]).sum(1, dtype=np.int64)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-3))


def _gather(nodes: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that put all nodes of a band which could be linked into one cluster each."""
    group, open_ = np.arange(nodes.size), np.arange(nodes.size)
    while open_.size > 1:
        alike = _compared(sketches[open_], 0)
        for other in open_[1:][alike[1:] >= JOINS]:
            if group[other] != group[open_[0]]:
                yield int(nodes[open_[0]]), int(nodes[other])
                group[group == group[other]] = group[open_[0]]
        strays = open_[alike < JOINS]
        # The next hub is a stray; the hub's nodes that may be linked to strays stay, behind them.
        open_ = np.concatenate([strays, open_[(alike >= JOINS) & (alike < STRAYS)]]) if strays.size else strays


def _gathered(members: DataFrame) -> DataFrame:
    """`_gather` for every band of a table of band members, many bands to a task."""
    packs = members.count() // 50_000 + 1

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        bands, nodes = table.column("band").to_numpy(), table.column("node").to_numpy()
        sketches = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_BITS // 64)
        heads = np.append(np.flatnonzero(np.concatenate([[True], bands[1:] != bands[:-1]])), bands.size)
        links = {link for a, b in zip(heads, heads[1:]) for link in _gather(nodes[a:b], sketches[a:b])}
        return pa.table({"node": pa.array([a for a, _ in links], pa.int64()), "hub": pa.array([b for _, b in links], pa.int64())})

    return members.groupBy(F.pmod(F.xxhash64("band", F.lit("pack")), F.lit(packs))).applyInArrow(run, "node long, hub long")


def _clusters(nodes: DataFrame) -> DataFrame:
    """Nodes that could be linked, directly or through others, as `node` and `root`."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = settled(banded.join(sizes, "band").join(nodes.select("node", "sketch"), "node"))
    found = [_gathered(members.where(F.col("n") <= BAND_NODES).drop("n"))]
    members = members.where(F.col("n") > BAND_NODES).drop("n")
    while members.take(1):
        # A band too large for one task compares its nodes with its hub in as many tasks as it needs.
        hubs = members.groupBy("band").agg(F.min_by(F.struct(F.col("node").alias("hub"), F.col("sketch").alias("hub_sketch")), F.xxhash64("node")).alias("h"))
        compared = members.join(hubs.select("band", "h.*"), "band").where("node <> hub").withColumn("alike", sketch_similarity(F.col("sketch"), F.col("hub_sketch")))
        compared = settled(compared.select("band", "node", "sketch", "hub", "alike"))
        found.append(compared.where(F.col("alike") >= JOINS).select("node", "hub").distinct())
        # Nodes unlike the hub look for each other, and for those of the hub's nodes that are not quite like it.
        strays = compared.where(F.col("alike") < JOINS).select("band").distinct()
        rest = compared.where(F.col("alike") < STRAYS).join(strays, "band").select("band", "node", "sketch")
        rest = settled(rest.join(rest.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
        found.append(_gathered(rest.where(F.col("n") <= BAND_NODES).drop("n")))
        members = rest.where(F.col("n") > BAND_NODES).drop("n")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    stars = components(links)
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def set_links(sets: list[np.ndarray], percent: float = PERCENT) -> list[tuple[int, int]]:
    """Links that connect what the pairs of sets with a Jaccard similarity of `percent` or more connect.

    A set compared with all others is settled. Once the sets that are not
    settled belong to one group, no link between groups can be missing.
    """
    sizes = np.array([s.size for s in sets])
    place = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group, open_ = np.arange(len(sets)), np.ones(len(sets), bool)
    marked = np.zeros(int(place.max()) + 1, bool)
    links = []
    while True:
        groups, counts = np.unique(group[open_], return_counts=True)
        if groups.size < 2:
            return links
        # The next one is from a group with few open sets: the largest is never gone through.
        pivot = int(np.flatnonzero(open_ & (group == groups[counts.argmin()]))[0])
        own = place[starts[pivot] : starts[pivot] + sizes[pivot]]
        marked[own] = True
        both = np.add.reduceat(marked[place], starts, dtype=np.int64)
        marked[own] = False
        for other in np.flatnonzero(100 * both >= percent * (sizes + sizes[pivot] - both)):
            if group[other] != group[pivot]:
                links.append((pivot, int(other)))
                group[group == group[other]] = group[pivot]
        open_[pivot] = False


def confirmed_links(docs: DataFrame, nodes: DataFrame, clusters: DataFrame, words: int, percent: float) -> DataFrame:
    """Links between nodes, confirmed on their full sets."""
    members = clusters.join(nodes.select("node", "first_id", "n_shingles"), "node")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit("block")), F.col("parts")).cast("int")
    # Every pair of blocks meets in one task, also a block with itself.
    members = members.join(sizes, "root").withColumn("part", part).select(
        F.col("first_id").alias("doc_id"), F.col("node").alias("of_node"), "root", "part", "parts"
    )

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in blocks(batch):
                sets = _sets(data, offsets, words)
                own = [rows.column(c) for c in ("of_node", "root", "part", "parts")]
                found = pa.RecordBatch.from_arrays([*own, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "root", "part", "parts", "shingles"])
                # A repeated doc_id can have other texts.
                yield found.filter(pa.array(set_nodes(sets) == rows.column("of_node").to_numpy()))

    def confirm(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("node").to_numpy(), return_index=True)
        lists = table.column("shingles").combine_chunks()
        links = set_links([lists[int(i)].values.to_numpy() for i in first], percent)
        return pa.table({"node": ids[[a for a, _ in links]] if links else np.zeros(0, np.int64), "near": ids[[b for _, b in links]] if links else np.zeros(0, np.int64)})

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    sets = rows.mapInArrow(shingles, "node long, root long, part int, parts int, shingles array<long>")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("low"), F.greatest(p, "part").alias("high")))
    return sets.select("node", "root", "shingles", F.explode(pairs).alias("pair")).groupBy("root", "pair").applyInArrow(confirm, "node long, near long")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each row's doc_id with n_shingles, component_id (the smallest doc_id of its group) and kept.

    `docs` needs doc_id and text; it is read twice. Words are runs without ASCII
    white space, A-Z taken as a-z. A text of fewer words than a shingle is one
    shingle; a text without words, or null, has none and is a group of its own.
    `kept` marks the document that stands for its group: doc_id = component_id.
    """
    rows = settled(sketched(docs, words))
    nodes = settled(
        rows.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    groups = components(confirmed_links(docs, nodes, _clusters(nodes), words, percent))
    rooted = nodes.select("node", "first_id").join(groups, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("low"))
    named = rooted.join(lowest, "root").select("node", "low")
    component = F.coalesce("low", "doc_id")
    return rows.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
