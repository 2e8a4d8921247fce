"""Connected components of a graph given as links, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to, as `node` and `root`.

    `links` has two columns of the same type. Every round hangs the larger
    neighbours of a node on its smallest neighbour, then the smaller ones; the
    links turn into stars within a number of rounds that grows with the
    logarithm of the component, also for chains and for nodes with very many
    links.
    """
    a, b = links.columns
    stars = settled(_downward(links.select(F.col(a).alias("node"), F.col(b).alias("root"))))
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars
        seen = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = _downward(both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")))
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = settled(_downward(smaller.unionByName(lowest.withColumnRenamed("low", "root"))))


def _downward(links: DataFrame) -> DataFrame:
    return links.where("node <> root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct()
