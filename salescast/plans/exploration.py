"""First looks at the data and the daily fact table.

These are the first looks a forecasting team takes at its data (row counts
and a summary per store, a preview, narrowing to one store) and two cleaning
steps (flagging bad sales, filling missing prices with the store mean), all
over the current daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.columns import store_of_listing
from salescast.operators.cleaning import current_rows, mark_sales as flag_sales
from salescast.operators.joins import PRICE_KEY, broadcast_if_few, daily_fact, weekly_price
from salescast.plans.common import CURRENT_ROWS_SQL, WEEKLY_PRICE_SQL, current_daily
from salescast.sources.storage import checkpointed, fresh_dir, write_once
from salescast.sources.tables import read_calendar, read_daily_sales, read_sell_prices

DEFAULT_STORE = "STH_2"
PREVIEW_ROWS = 20


def build_daily_fact_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact as a lazy frame (not written)."""
    return daily_fact(
        read_daily_sales(spark, data_dir), read_calendar(spark, data_dir), read_sell_prices(spark, data_dir)
    )


def build_daily_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily fact table, partitioned by year and month, and return it as written."""
    path = out_dir or fresh_dir(spark, "daily_fact")
    write_once(build_daily_fact_frame(spark, data_dir), path, partition_by=["year", "month"], cluster_by=["id"])
    written = spark.read.parquet(path)
    return written.select(
        "id", "item_id", "dept_id", "cat_id", "store_id", "d", "date",
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "wm_yr_wk", "snap", "sales", "sell_price",
    )


DAILY_FACT_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {WEEKLY_PRICE_SQL}
SELECT cur.id, cur.item_id, cur.dept_id, cur.cat_id, cur.store AS store_id, cur.d, cur.date,
       cur.year, cur.month, cur.wm_yr_wk,
       CASE split_part(cur.store, '_', 1) WHEN 'NRT' THEN cur.snap_NRT WHEN 'CTR' THEN cur.snap_CTR
            WHEN 'STH' THEN cur.snap_STH END AS snap,
       cur.sales, wp.sell_price
FROM cur LEFT JOIN wp ON wp.store_id = cur.store AND wp.item_id = cur.item_id AND wp.wm_yr_wk = cur.wm_yr_wk
"""


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily rows per store."""
    rows = current_daily(spark, data_dir, columns=("item_id",), calendar_columns=())
    return rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_rows"))


STORE_ROW_COUNTS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT store AS store_id, count(*) AS n_rows FROM cur GROUP BY 1
"""


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily shelf price and total delivered sales per store, before cleaning."""
    fact = build_daily_fact_frame(spark, data_dir)
    return fact.groupBy("store_id").agg(
        F.avg("sell_price").alias("avg_sell_price"),
        F.sum("sales").cast("bigint").alias("total_sales"),
    )


STORE_SUMMARY_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {WEEKLY_PRICE_SQL}
SELECT cur.store AS store_id, avg(wp.sell_price) AS avg_sell_price, CAST(sum(cur.sales) AS BIGINT) AS total_sales
FROM cur LEFT JOIN wp ON wp.store_id = cur.store AND wp.item_id = cur.item_id AND wp.wm_yr_wk = cur.wm_yr_wk
GROUP BY 1
"""


def preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A repeatable first page of the daily fact: the first ``n`` rows by id, then date.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``), so only ``n`` rows per task reach the final step. Prices are
    looked up for those rows alone.
    """
    rows = current_rows(read_daily_sales(spark, data_dir), read_calendar(spark, data_dir),
                        columns=("item_id", "sales"), calendar_columns=("date", "wm_yr_wk"))
    page = checkpointed(rows.orderBy("id", "date").limit(n).withColumn("store_id", store_of_listing()))
    keys = F.broadcast(page.select(*PRICE_KEY))
    page = page.join(weekly_price(read_sell_prices(spark, data_dir).join(keys, PRICE_KEY, "left_semi")), PRICE_KEY, "left")
    pos = F.row_number().over(Window.orderBy("id", "date")).cast("int")
    return page.select(pos.alias("position"), "id", "date", "sales", "sell_price")


PREVIEW_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {WEEKLY_PRICE_SQL}
SELECT CAST(row_number() OVER (ORDER BY cur.id, cur.date) AS INTEGER) AS position,
       cur.id, cur.date, cur.sales, wp.sell_price
FROM cur LEFT JOIN wp ON wp.store_id = cur.store AND wp.item_id = cur.item_id AND wp.wm_yr_wk = cur.wm_yr_wk
ORDER BY cur.id, cur.date LIMIT 20
"""


def store_daily_rows(spark: SparkSession, data_dir: str, store: str = DEFAULT_STORE) -> DataFrame:
    """Current daily rows of one store.

    The listing key ends in ``_<store>``, so a suffix filter reaches the
    parquet scan and only that store's records are shuffled for the
    deduplication; the exact store comparison follows it.
    """
    raw = read_daily_sales(spark, data_dir).where(F.col("id").endswith(f"_{store}"))
    rows = current_rows(raw, read_calendar(spark, data_dir), columns=("item_id", "dept_id", "sales"))
    rows = rows.where(store_of_listing() == F.lit(store))
    return rows.select("id", "item_id", "dept_id", "d", "sales", "loaded_at")


STORE_DAILY_ROWS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT id, item_id, dept_id, d, sales, loaded_at FROM cur WHERE store = 'STH_2'
"""


def mark_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag zero, negative and missing daily sales of the current rows, with the clamped figure."""
    rows = current_rows(read_daily_sales(spark, data_dir), read_calendar(spark, data_dir), columns=("sales",))
    return flag_sales(rows)


MARK_SALES_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT id, d, sales, coalesce(sales = 0, false) AS is_zero, coalesce(sales < 0, false) AS is_negative,
       sales IS NULL AS is_missing, CAST(units AS INTEGER) AS sales_clamped
FROM cur
"""


def impute_store_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing daily prices with the store's mean price; known prices stay.

    The priced rows are written once and read twice: for the store means, and
    to fill them in. The means are broadcast after a check of their number, so the
    daily rows are not shuffled by store.
    """
    priced = build_daily_fact_frame(spark, data_dir).select("id", "d", "store_id", "sell_price")
    fact = spark.read.parquet(write_once(priced, fresh_dir(spark, "priced_days")))
    means = broadcast_if_few(checkpointed(fact.groupBy("store_id").agg(F.avg("sell_price").alias("store_mean"))))
    joined = fact.join(means, "store_id", "left")
    missing = F.col("sell_price").isNull() & F.col("store_mean").isNotNull()
    return joined.select(
        "id",
        "d",
        "store_id",
        F.coalesce("sell_price", "store_mean").alias("sell_price"),
        missing.alias("imputed"),
    )


IMPUTE_STORE_MEAN_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {WEEKLY_PRICE_SQL},
f AS (
  SELECT cur.id, cur.d, cur.store AS store_id, wp.sell_price
  FROM cur LEFT JOIN wp ON wp.store_id = cur.store AND wp.item_id = cur.item_id AND wp.wm_yr_wk = cur.wm_yr_wk
),
m AS (SELECT store_id, avg(sell_price) AS store_mean FROM f GROUP BY 1)
SELECT f.id, f.d, f.store_id, coalesce(f.sell_price, m.store_mean) AS sell_price,
       (f.sell_price IS NULL AND m.store_mean IS NOT NULL) AS imputed
FROM f JOIN m USING (store_id)
"""
