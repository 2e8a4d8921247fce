"""Inputs shared by the jobs, and the DuckDB SQL fragments that state their expected results.

``current_daily`` is the starting point of most analytics: the current row of
every listing day, with the store taken from the listing key and units
clamped at zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.columns import clamped_units, store_of_listing
from salescast.operators.cleaning import current_rows
from salescast.sources.tables import read_calendar, read_daily_sales

# DuckDB: current rows (latest load per listing day, ties to the larger record),
# with the store read from the listing key and units clamped at zero.
CURRENT_ROWS_SQL = """
cur AS (
  SELECT s.id, s.item_id, s.dept_id, s.cat_id, s.d, s.sales, s.loaded_at, s.record_id, s.note,
         substr(s.id, length(s.item_id) + 2) AS store,
         CASE WHEN s.sales IS NULL OR s.sales < 0 THEN 0 ELSE s.sales END AS units,
         c.date, c.year, c.month, c.wm_yr_wk, c.wday,
         c.event_name_1, c.event_name_2, c.snap_NRT, c.snap_CTR, c.snap_STH
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id, d ORDER BY loaded_at DESC, record_id DESC) AS rn
    FROM daily_sales WHERE d IS NOT NULL
  ) s JOIN calendar c ON c.d = s.d
  WHERE s.rn = 1
)"""

# DuckDB: one usable price per store, item and week (smallest positive price).
WEEKLY_PRICE_SQL = """
wp AS (
  SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS sell_price
  FROM sell_prices WHERE sell_price > 0
  GROUP BY 1, 2, 3
)"""


def current_daily(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("item_id", "dept_id", "cat_id", "sales"),
    calendar_columns: Sequence[str] = ("date", "year", "month"),
) -> DataFrame:
    """Current rows with ``store_id`` (from the listing key) and ``units``."""
    cols = list(dict.fromkeys([*columns, "item_id", "sales"]))
    rows = current_rows(
        read_daily_sales(spark, data_dir),
        read_calendar(spark, data_dir),
        columns=cols,
        calendar_columns=calendar_columns,
    )
    return rows.withColumn("store_id", store_of_listing()).withColumn("units", clamped_units("sales"))


def latest_sales_date(spark: SparkSession, data_dir: str):
    """Latest date among current rows, as a Python ``date`` (None without rows).

    Current rows hold exactly one row per distinct listing day with a
    calendar day, so their latest date is the latest calendar day of any
    record: a scan with a broadcast semi-join and a global max, no
    deduplication needed. Only that single value reaches the driver.
    """
    days = read_calendar(spark, data_dir).select("d", "date")
    sales = read_daily_sales(spark, data_dir).select("d").where(F.col("d").isNotNull())
    return sales.join(F.broadcast(days), "d").agg(F.max("date")).first()[0]
