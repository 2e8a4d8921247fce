"""Gapless numbers within groups, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PIECE = 50_000


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add `name`: 0, 1, 2, ... over the rows of each `group`, the same on every run.

    Rows are dealt by a hash of `order` into pieces of about 50,000. Each
    piece is sorted by itself, and a small table of piece sizes gives the
    number at which it starts, so a group of any size spreads over the cluster.
    Rows equal in all of `order` are interchangeable.
    """
    pieces = df.count() // ROWS_PER_PIECE + 1
    dealt = df.withColumn("_piece", F.pmod(F.xxhash64(F.lit("piece"), *order), F.lit(pieces)).cast("int"))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_piece").count()
        .select(group, "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(starts, [group, "_piece"])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_piece", "_start", "_place")
    )
