"""Row-level cleaning of the daily sales feed.

The feed carries exact repeated records and later corrections of a listing
day. Almost every job starts from the *current rows*: per listing and day,
the latest delivered record. That choice is a top-1 per ``(id, d)``; the key
is fine-grained, so even a store holding a large share of the rows spreads
over many tasks, and a partial top-1 runs in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.columns import clamped_units, store_of_listing


def calendar_days(calendar: DataFrame, *cols: str) -> DataFrame:
    """The calendar reduced to the given columns; one row per day, so it is
    bounded by the calendar's span (a few thousand rows) and safe to broadcast."""
    return F.broadcast(calendar.select("d", *[c for c in cols if c != "d"]))


def current_rows(
    sales: DataFrame,
    calendar: DataFrame,
    columns: Sequence[str] = ("item_id", "dept_id", "cat_id", "sales"),
    calendar_columns: Sequence[str] = (),
) -> DataFrame:
    """Current daily rows: per ``(id, d)`` with ``d`` a calendar day, the record
    with the latest ``loaded_at``, ties going to the larger ``record_id``.

    Only ``columns`` (plus ``id``, ``d``, ``loaded_at``, ``record_id``) travel
    through the shuffle, so callers that need two columns do not pay for ten.
    The calendar semi-join is a broadcast (the calendar is one row per day);
    ``calendar_columns`` are attached from the same broadcast.
    """
    keep = [c for c in dict.fromkeys(columns) if c not in ("id", "d", "loaded_at", "record_id")]
    days = calendar_days(calendar, *calendar_columns)
    valid = sales.where(F.col("d").isNotNull()).select("id", "d", "loaded_at", "record_id", *keep)
    # Filtering on row_number() = 1 lets Spark add a per-task partial limit before
    # the shuffle, so many copies of one record collapse map-side.
    order = Window.partitionBy("id", "d").orderBy(F.col("loaded_at").desc(), F.col("record_id").desc())
    latest = valid.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")
    return latest.join(days, "d", "inner")


def mark_sales(rows: DataFrame, column: str = "sales") -> DataFrame:
    """Flag zero, negative and missing sales before clamping, and add the clamped figure."""
    s = F.col(column)
    return rows.select(
        "id",
        "d",
        s.alias(column),
        F.coalesce(s == 0, F.lit(False)).alias("is_zero"),
        F.coalesce(s < 0, F.lit(False)).alias("is_negative"),
        s.isNull().alias("is_missing"),
        clamped_units(column).alias(f"{column}_clamped"),
    )
