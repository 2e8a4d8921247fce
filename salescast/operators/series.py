"""Monthly store-department series: rollup, gap filling and calendar lags.

A series is one store and department. Monthly units come from one
aggregation of the current daily rows (partial aggregation makes the
shuffle proportional to series x months, not to daily rows). Gap filling
generates each series' month range with ``sequence`` and joins the units
back; the windows that follow run per series over at most one row per
month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.columns import month_index

SERIES_KEYS = ["store_id", "dept_id"]


def last_complete_month(latest: dt.date | None) -> tuple[int, int] | None:
    """The latest month all of whose days are on or before ``latest``."""
    if latest is None:
        return None
    nxt = latest + dt.timedelta(days=1)
    if nxt.month != latest.month:
        return latest.year, latest.month
    first = latest.replace(day=1) - dt.timedelta(days=1)
    return first.year, first.month


def monthly_units(rows: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Units per series, year and month of the current rows."""
    return rows.groupBy(*keys, "year", "month").agg(F.sum("units").cast("bigint").alias("units"))


def fill_months(monthly: DataFrame, last: tuple[int, int] | None, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """One row per series and month from its first month through ``last``.

    ``units`` is 0 and ``filled`` true for months without rows; months after
    ``last`` are dropped, and series starting after it are absent.
    """
    if last is None:
        return monthly.limit(0).select(*keys, "year", "month", F.col("units").cast("bigint").alias("units"),
                                       F.lit(False).alias("filled"))
    last_idx = last[0] * 12 + last[1] - 1
    with_idx = monthly.withColumn("m", month_index()).where(F.col("m") <= last_idx)
    first = with_idx.groupBy(*keys).agg(F.min("m").alias("first_m"))
    spine = first.select(*keys, F.explode(F.sequence("first_m", F.lit(last_idx))).alias("m"))
    joined = spine.join(with_idx.drop("year", "month"), [*keys, "m"], "left")
    return joined.select(
        *keys,
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.col("units").isNull().alias("filled"),
    )


def calendar_lags(filled: DataFrame, column: str, lags: list[int], keys: list[str] = SERIES_KEYS,
                  prefix: str = "lag_") -> DataFrame:
    """Add ``<prefix><k>``: ``column`` of the same series ``k`` calendar months earlier.

    The range frame is keyed on the month index, so a lag is NULL where that
    month is absent instead of silently taking an older row.
    """
    idx = month_index()
    out = filled.withColumn("_m", idx)
    w = Window.partitionBy(*keys).orderBy("_m")
    cols = {}
    for k in lags:
        frame = w.rangeBetween(-k, -k)
        cols[f"{prefix}{k}"] = F.first(column).over(frame)
    return out.withColumns(cols).drop("_m")
