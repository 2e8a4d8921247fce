"""Rollups of current daily units: by week, month, hierarchy level, weekday.

Every rollup here aggregates the large daily table down to a small grain
first (partial aggregation runs map-side), and only then applies windows or
joins on the small result, so no task ever holds a whole store's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.columns import safe_ratio, state_of_store
from salescast.operators.hierarchy import HIERARCHY_COLUMNS, at_levels
from salescast.operators.joins import weekly_price
from salescast.plans.common import CURRENT_ROWS_SQL, WEEKLY_PRICE_SQL, current_daily
from salescast.sources.tables import read_sell_prices

TOP_ITEMS = 10


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units, listings and days per store and department.

    Current rows are unique per listing and day, so both distinct counts come
    from plain aggregates: rows first collapse to one per listing and week
    (carrying a bit per weekday seen), then listings are a count and days the
    number of bits set in the OR of the weekday masks. Both steps aggregate
    map-side; no row-duplicating distinct expansion is needed.
    """
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"),
                         calendar_columns=("wm_yr_wk", "wday"))
    keys = ["store_id", "dept_id", "wm_yr_wk"]
    per_listing = rows.groupBy(*keys, "id").agg(
        F.sum("units").alias("units"),
        F.bit_or(F.expr("shiftleft(1, wday)")).alias("mask"),
    )
    weekly = per_listing.groupBy(*keys).agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("listings"),
        F.bit_or("mask").alias("mask"),
    )
    return weekly.select(*keys, "units", "listings", F.bit_count("mask").cast("bigint").alias("days"))


WEEKLY_ROLLUP_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT store AS store_id, dept_id, wm_yr_wk, CAST(sum(units) AS BIGINT) AS units,
       count(DISTINCT id) AS listings, count(DISTINCT d) AS days
FROM cur GROUP BY 1, 2, 3
"""


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units at every level of the store and product hierarchy.

    Daily rows are first reduced to store x department x month; the nine
    levels are then one GROUPING SETS aggregate over that small table, so the
    daily data is read and shuffled once, not nine times.
    """
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "cat_id", "sales"))
    base = (
        rows.withColumn("state_id", state_of_store(F.col("store_id")))
        .groupBy(*HIERARCHY_COLUMNS, "year", "month")
        .agg(F.sum("units").alias("units"))
    )
    return at_levels(base, ["year", "month"], [F.sum("units").cast("bigint").alias("units")])


HIERARCHY_ROLLUP_SQL = f"""
WITH {CURRENT_ROWS_SQL},
b AS (SELECT split_part(store, '_', 1) AS state_id, store AS store_id, cat_id, dept_id, year, month, units FROM cur)
SELECT 'total' AS level, NULL::VARCHAR AS state_id, NULL::VARCHAR AS store_id, NULL::VARCHAR AS cat_id, NULL::VARCHAR AS dept_id, year, month, CAST(sum(units) AS BIGINT) AS units FROM b GROUP BY year, month
UNION ALL SELECT 'state', state_id, NULL, NULL, NULL, year, month, CAST(sum(units) AS BIGINT) FROM b GROUP BY state_id, year, month
UNION ALL SELECT 'store', NULL, store_id, NULL, NULL, year, month, CAST(sum(units) AS BIGINT) FROM b GROUP BY store_id, year, month
UNION ALL SELECT 'cat', NULL, NULL, cat_id, NULL, year, month, CAST(sum(units) AS BIGINT) FROM b GROUP BY cat_id, year, month
UNION ALL SELECT 'dept', NULL, NULL, NULL, dept_id, year, month, CAST(sum(units) AS BIGINT) FROM b GROUP BY dept_id, year, month
UNION ALL SELECT 'state_cat', state_id, NULL, cat_id, NULL, year, month, CAST(sum(units) AS BIGINT) FROM b GROUP BY state_id, cat_id, year, month
UNION ALL SELECT 'state_dept', state_id, NULL, NULL, dept_id, year, month, CAST(sum(units) AS BIGINT) FROM b GROUP BY state_id, dept_id, year, month
UNION ALL SELECT 'store_cat', NULL, store_id, cat_id, NULL, year, month, CAST(sum(units) AS BIGINT) FROM b GROUP BY store_id, cat_id, year, month
UNION ALL SELECT 'store_dept', NULL, store_id, NULL, dept_id, year, month, CAST(sum(units) AS BIGINT) FROM b GROUP BY store_id, dept_id, year, month
"""


def priced_daily(spark: SparkSession, data_dir: str, calendar_columns=("year", "month", "wm_yr_wk")) -> DataFrame:
    """Current rows with units and the week's usable price (NULL when none)."""
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"), calendar_columns=calendar_columns)
    prices = weekly_price(read_sell_prices(spark, data_dir))
    return rows.join(prices, ["store_id", "item_id", "wm_yr_wk"], "left")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units, revenue and unpriced units per store and department."""
    rows = priced_daily(spark, data_dir)
    priced = F.col("sell_price").isNotNull()
    return rows.groupBy("store_id", "dept_id", "year", "month").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(priced, F.col("units") * F.col("sell_price"))), F.lit(0.0)).alias("revenue"),
        F.sum(F.when(~priced, F.col("units")).otherwise(0)).cast("bigint").alias("unpriced_units"),
    )


MONTHLY_REVENUE_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {WEEKLY_PRICE_SQL}
SELECT cur.store AS store_id, cur.dept_id, cur.year, cur.month, CAST(sum(cur.units) AS BIGINT) AS units,
       coalesce(sum(cur.units * wp.sell_price), 0.0) AS revenue,
       CAST(sum(CASE WHEN wp.sell_price IS NULL THEN cur.units ELSE 0 END) AS BIGINT) AS unpriced_units
FROM cur LEFT JOIN wp ON wp.store_id = cur.store AND wp.item_id = cur.item_id AND wp.wm_yr_wk = cur.wm_yr_wk
GROUP BY 1, 2, 3, 4
"""


def top_items_by_revenue(spark: SparkSession, data_dir: str, k: int = TOP_ITEMS) -> DataFrame:
    """The ``k`` items with the highest revenue in each store, ties by item id.

    The ranking filter on ``row_number`` lets Spark insert a partial
    per-task top-k before the exchange to the store partitions, so a store
    with millions of items still sends only ``k`` rows per task to its final
    ranking step.
    """
    rows = priced_daily(spark, data_dir, calendar_columns=("wm_yr_wk",))
    revenue = rows.groupBy("store_id", "item_id").agg(
        F.coalesce(F.sum(F.col("units") * F.col("sell_price")), F.lit(0.0)).alias("revenue")
    )
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("item_id").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("store_id", "rank", "item_id", "revenue")


TOP_ITEMS_BY_REVENUE_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {WEEKLY_PRICE_SQL},
r AS (
  SELECT cur.store AS store_id, cur.item_id, coalesce(sum(cur.units * wp.sell_price), 0.0) AS revenue
  FROM cur LEFT JOIN wp ON wp.store_id = cur.store AND wp.item_id = cur.item_id AND wp.wm_yr_wk = cur.wm_yr_wk
  GROUP BY 1, 2
)
SELECT store_id, rank, item_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, item_id) AS INTEGER) AS rank FROM r
) WHERE rank <= 10
"""


def store_dept_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's share of its store's monthly units."""
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"))
    monthly = rows.groupBy("store_id", "dept_id", "year", "month").agg(F.sum("units").cast("bigint").alias("units"))
    store_units = F.sum("units").over(Window.partitionBy("store_id", "year", "month")).cast("bigint")
    out = monthly.withColumn("store_units", store_units)
    return out.withColumn("share", safe_ratio(F.col("units"), F.col("store_units")))


STORE_DEPT_SHARE_SQL = f"""
WITH {CURRENT_ROWS_SQL},
m AS (SELECT store AS store_id, dept_id, year, month, CAST(sum(units) AS BIGINT) AS units FROM cur GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN store_units = 0 THEN NULL ELSE units / store_units END AS share FROM (
  SELECT *, CAST(sum(units) OVER (PARTITION BY store_id, year, month) AS BIGINT) AS store_units FROM m
)
"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each department's units sold on each day of the week (1 = Saturday)."""
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"), calendar_columns=("wday",))
    by_day = rows.groupBy("dept_id", "wday").agg(F.sum("units").cast("bigint").alias("units"))
    total = F.sum("units").over(Window.partitionBy("dept_id"))
    return by_day.withColumn("share", safe_ratio(F.col("units"), total))


WEEKDAY_PROFILE_SQL = f"""
WITH {CURRENT_ROWS_SQL},
w AS (SELECT dept_id, wday, CAST(sum(units) AS BIGINT) AS units FROM cur GROUP BY 1, 2)
SELECT dept_id, wday, units,
       CASE WHEN sum(units) OVER (PARTITION BY dept_id) = 0 THEN NULL
            ELSE units / sum(units) OVER (PARTITION BY dept_id) END AS share
FROM w
"""


def new_listings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings each store starts selling per month (month of a listing's first current row)."""
    rows = current_daily(spark, data_dir, columns=("item_id",), calendar_columns=("date", "year", "month"))
    first = rows.groupBy("id", "store_id").agg(F.min(F.struct("date", "year", "month")).alias("f"))
    return (
        first.groupBy("store_id", F.col("f.year").alias("year"), F.col("f.month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_listings"))
    )


NEW_LISTINGS_BY_MONTH_SQL = f"""
WITH {CURRENT_ROWS_SQL},
f AS (SELECT id, store, min(date) AS first_date FROM cur GROUP BY 1, 2)
SELECT store AS store_id, CAST(year(first_date) AS INTEGER) AS year, CAST(month(first_date) AS INTEGER) AS month,
       count(*) AS new_listings
FROM f GROUP BY 1, 2, 3
"""

# Relative standard deviation asked of the distinct-count sketch: tight enough
# that nearly every estimate lies within a few percent of the exact count.
DISTINCT_SKETCH_RSD = 0.01


def approx_distinct_items(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Approximate distinct items sold (units above 0) per store and month.

    A HyperLogLog++ sketch per group merges map-side, so the cost does not
    grow with the number of distinct items; a month with no sales gives 0.
    """
    rows = current_daily(spark, data_dir, columns=("item_id", "sales"))
    sold = F.when(F.col("units") > 0, F.col("item_id"))
    return rows.groupBy("store_id", "year", "month").agg(
        F.approx_count_distinct(sold, rsd).cast("bigint").alias("items_approx")
    )


APPROX_DISTINCT_ITEMS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT store AS store_id, year, month, count(DISTINCT CASE WHEN units > 0 THEN item_id END) AS items_approx
FROM cur GROUP BY 1, 2, 3
"""

# Quantiles of daily units reported per department.
SALES_QUANTILES = [0.5, 0.9, 0.99]
# Accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily units per department."""
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"))
    q = F.percentile_approx("units", SALES_QUANTILES, QUANTILE_ACCURACY)
    agg = rows.groupBy("dept_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "dept_id",
        "n",
        F.col("q")[0].cast("bigint").alias("q50"),
        F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"),
    )
