"""Reading the corpus tables, and cutting the lineage of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.sources.storage import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder: a lost executor costs no earlier stage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


#: Rows of numbers that may be broadcast; and elements of arrays, at about 32 bytes each.
BROADCAST_ROWS, BROADCAST_ELEMENTS = 500_000, 4_000_000


def small(df: DataFrame, array: str | None = None) -> DataFrame:
    """Marked for broadcast if it is small enough; else a join shuffles both sides. Counts the rows.

    For rows that hold an `array` of any length, its elements are counted instead.
    """
    if array:
        fits = (df.agg(F.sum(F.size(array) + 1)).first()[0] or 0) <= BROADCAST_ELEMENTS
    else:
        fits = df.count() <= BROADCAST_ROWS
    return F.broadcast(df) if fits else df
