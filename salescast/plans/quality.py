"""Load quality: defect counts, corrections, late arrivals, freshness, price defects.

These jobs read the raw feeds as delivered. Counting jobs use one
aggregation pass per table with conditional counts, so adding a check adds
an expression, not another scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.columns import clamped_units, month_index, safe_ratio, store_of_listing, utc_date
from salescast.operators.cleaning import calendar_days
from salescast.operators.series import last_complete_month
from salescast.plans.common import latest_sales_date
from salescast.plans.demand import CLEAN_PRICES_SQL, clean_weekly_prices
from salescast.sources.tables import (
    day_columns_of,
    read_calendar,
    read_daily_sales,
    read_sales_wide,
    read_sell_prices,
)

# Days after its sales day that a record may load without counting as late.
LATE_AFTER_DAYS = 1
# Days after a month's end at which its known units are compared with the final ones.
KNOWN_AFTER_DAYS = (1, 7, 30, 90)


def _check_rows(table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into (table_name, check, n) rows."""
    names = counts.columns
    stacked = ", ".join(f"'{c}', `{c}`" for c in names)
    return counts.selectExpr(f"stack({len(names)}, {stacked}) AS (check, n)").select(
        F.lit(table).alias("table_name"), "check", F.col("n").cast("bigint").alias("n")
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect in the raw sales, price and wide tables."""
    sales = read_daily_sales(spark, data_dir)
    s = F.col("sales")
    store = F.col("store_id")
    raw_counts = sales.agg(
        (F.count(F.lit(1)) - F.countDistinct("record_id")).alias("repeat"),
        F.count_if(s.isNull()).alias("null_sales"),
        F.count_if(s < 0).alias("negative_sales"),
        F.count_if(F.col("d").isNull()).alias("null_day"),
        F.count_if(store.isNull() | (store != F.upper(F.trim(store)))).alias("bad_store"),
        F.count_if(F.col("state_id").isNull()).alias("null_state"),
    )
    versions = (
        sales.where(F.col("d").isNotNull())
        .groupBy("id", "d")
        .agg(F.countDistinct("record_id").alias("v"))
        .agg(F.coalesce(F.sum(F.col("v") - 1), F.lit(0)).alias("superseded"))
    )
    sales_checks = _check_rows("daily_sales", raw_counts).unionByName(_check_rows("daily_sales", versions))

    prices = read_sell_prices(spark, data_dir)
    p = F.col("sell_price")
    key = ["store_id", "item_id", "wm_yr_wk"]
    price_rows = prices.groupBy(*key, "sell_price").agg(F.count(F.lit(1)).alias("copies"))
    price_counts = price_rows.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeat"),
        F.coalesce(F.sum(F.when(p.isNull(), F.col("copies"))), F.lit(0)).alias("null_price"),
        F.coalesce(F.sum(F.when(p <= 0, F.col("copies"))), F.lit(0)).alias("nonpositive_price"),
    )
    conflicts = (
        price_rows.where(p.isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("k"))
        .agg(F.count_if(F.col("k") >= 2).alias("conflict"))
    )
    price_checks = _check_rows("sell_prices", price_counts).unionByName(_check_rows("sell_prices", conflicts))

    wide = read_sales_wide(spark, data_dir)
    days = day_columns_of(wide)
    distinct = wide.dropDuplicates(["id"])
    cells = distinct.select(F.explode(F.array(*[F.col(c) for c in days])).alias("v"))
    wide_repeat = wide.agg((F.count(F.lit(1)) - F.countDistinct("id")).alias("repeat"))
    wide_cells = cells.agg(
        F.count_if(F.col("v").isNull()).alias("null_cell"),
        F.count_if(F.col("v") < 0).alias("negative_cell"),
    )
    wide_checks = _check_rows("sales_wide", wide_repeat).unionByName(_check_rows("sales_wide", wide_cells))
    return sales_checks.unionByName(price_checks).unionByName(wide_checks)


DATA_QUALITY_REPORT_SQL = """
WITH dw AS (SELECT DISTINCT * FROM sales_wide),
cells AS (SELECT v FROM dw UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_[0-9]+$')))),
pr AS (SELECT store_id, item_id, wm_yr_wk, sell_price, count(*) AS copies FROM sell_prices GROUP BY ALL)
SELECT 'daily_sales' AS table_name, 'repeat' AS "check", CAST(count(*) - count(DISTINCT record_id) AS BIGINT) AS n FROM daily_sales
UNION ALL SELECT 'daily_sales', 'null_sales', count(*) FILTER (WHERE sales IS NULL) FROM daily_sales
UNION ALL SELECT 'daily_sales', 'negative_sales', count(*) FILTER (WHERE sales < 0) FROM daily_sales
UNION ALL SELECT 'daily_sales', 'null_day', count(*) FILTER (WHERE d IS NULL) FROM daily_sales
UNION ALL SELECT 'daily_sales', 'bad_store', count(*) FILTER (WHERE store_id IS NULL OR store_id <> upper(trim(store_id))) FROM daily_sales
UNION ALL SELECT 'daily_sales', 'null_state', count(*) FILTER (WHERE state_id IS NULL) FROM daily_sales
UNION ALL SELECT 'daily_sales', 'superseded', CAST(coalesce(sum(v - 1), 0) AS BIGINT) FROM (
  SELECT count(DISTINCT record_id) AS v FROM daily_sales WHERE d IS NOT NULL GROUP BY id, d)
UNION ALL SELECT 'sell_prices', 'repeat', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM pr
UNION ALL SELECT 'sell_prices', 'null_price', CAST(coalesce(sum(copies) FILTER (WHERE sell_price IS NULL), 0) AS BIGINT) FROM pr
UNION ALL SELECT 'sell_prices', 'nonpositive_price', CAST(coalesce(sum(copies) FILTER (WHERE sell_price <= 0), 0) AS BIGINT) FROM pr
UNION ALL SELECT 'sell_prices', 'conflict', count(*) FROM (
  SELECT 1 FROM sell_prices WHERE sell_price IS NOT NULL GROUP BY store_id, item_id, wm_yr_wk
  HAVING count(DISTINCT sell_price) >= 2)
UNION ALL SELECT 'sales_wide', 'repeat', CAST((SELECT count(*) FROM sales_wide) - (SELECT count(*) FROM dw) AS BIGINT)
UNION ALL SELECT 'sales_wide', 'null_cell', count(*) FILTER (WHERE v IS NULL) FROM cells
UNION ALL SELECT 'sales_wide', 'negative_cell', count(*) FILTER (WHERE v < 0) FROM cells
"""


def sales_corrections_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing days reported by two or more distinct records: first and current figures."""
    sales = read_daily_sales(spark, data_dir).where(F.col("d").isNotNull())
    order = F.struct("loaded_at", "record_id")
    version = F.struct("sales", "loaded_at")
    per = sales.groupBy("id", "d").agg(
        F.size(F.collect_set("record_id")).cast("long").alias("versions"),
        F.min_by(version, order).alias("first"),
        F.max_by(version, order).alias("last"),
    )
    out = per.where(F.col("versions") >= 2)
    return out.select(
        "id", "d", "versions",
        F.col("first.sales").alias("first_sales"),
        F.col("last.sales").alias("current_sales"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        (~F.col("first.sales").eqNullSafe(F.col("last.sales"))).alias("changed"),
    )


SALES_CORRECTIONS_LOG_SQL = """
WITH v AS (
  SELECT id, d, sales, loaded_at,
         row_number() OVER (PARTITION BY id, d ORDER BY loaded_at, record_id) AS a,
         row_number() OVER (PARTITION BY id, d ORDER BY loaded_at DESC, record_id DESC) AS z,
         count(DISTINCT record_id) OVER (PARTITION BY id, d) AS versions
  FROM daily_sales WHERE d IS NOT NULL
)
SELECT f.id, f.d, f.versions, f.sales AS first_sales, l.sales AS current_sales,
       f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       f.sales IS DISTINCT FROM l.sales AS changed
FROM v f JOIN v l ON f.id = l.id AND f.d = l.d AND f.a = 1 AND l.z = 1
WHERE f.versions >= 2
"""


def late_arrivals(spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per store: distinct records, late records (loaded more than ``late_after``
    days after their sales day), their share and the longest delay."""
    sales = read_daily_sales(spark, data_dir).select("record_id", "id", "item_id", "d", "loaded_at")
    days = calendar_days(read_calendar(spark, data_dir), "date")
    records = sales.join(days, "d").dropDuplicates(["record_id"])
    delay = F.datediff(utc_date("loaded_at"), F.col("date"))
    per = records.select(store_of_listing().alias("store_id"), delay.alias("delay_days"))
    agg = per.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay_days") > late_after).alias("late_records"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )
    return agg.select(
        "store_id", "records", "late_records",
        (F.col("late_records") / F.col("records")).alias("late_share"), "max_delay_days",
    )


LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT DISTINCT s.record_id, substr(s.id, length(s.item_id) + 2) AS store_id,
         CAST(date_diff('day', c.date, CAST(s.loaded_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS delay_days
  FROM daily_sales s JOIN calendar c ON c.d = s.d
)
SELECT store_id, count(*) AS records, count(*) FILTER (WHERE delay_days > 1) AS late_records,
       count(*) FILTER (WHERE delay_days > 1) / count(*) AS late_share, max(delay_days) AS max_delay_days
FROM r GROUP BY 1
"""


def monthly_units_as_known(spark: SparkSession, data_dir: str, days_after: tuple[int, ...] = KNOWN_AFTER_DAYS) -> DataFrame:
    """How much of each month's final units was known some days after the month's end.

    For every number of days, each listing day counts with its latest record
    loaded by then. One grouping by listing day finds the records of all of them,
    so the feed is shuffled once. Months that end too near the latest load to be
    judged after that many days are left out.
    """
    latest = latest_sales_date(spark, data_dir)
    last = last_complete_month(latest) or (0, 1)
    days = calendar_days(read_calendar(spark, data_dir), "date", "year", "month")
    feed = read_daily_sales(spark, data_dir).select("id", "item_id", "dept_id", "d", "sales", "loaded_at", "record_id")
    records = feed.join(days, "d")
    newest_load = records.agg(F.max(utc_date("loaded_at"))).first()[0]
    delay = F.datediff(utc_date("loaded_at"), F.last_day("date"))
    records = records.where(month_index() <= last[0] * 12 + last[1] - 1).withColumns(
        {"_delay": delay, "_units": clamped_units("sales"), "_order": F.struct("loaded_at", "record_id")}
    )
    known = [F.max_by("_units", F.when(F.col("_delay") <= n, F.col("_order"))).alias(f"known_{n}") for n in days_after]
    per_day = records.groupBy("id", "d").agg(
        F.max_by(F.struct("item_id", "dept_id", "year", "month", F.col("_units").alias("final")), "_order").alias("r"), *known
    )
    months = per_day.select("id", "r.*", *[f"known_{n}" for n in days_after]).groupBy(
        store_of_listing().alias("store_id"), "dept_id", "year", "month"
    ).agg(F.sum("final").alias("final_units"), *[F.coalesce(F.sum(f"known_{n}"), F.lit(0)).alias(f"known_{n}") for n in days_after])
    steps = F.explode(F.array(*[F.struct(F.lit(n).alias("days_after"), F.col(f"known_{n}").alias("known_units")) for n in days_after]))
    out = months.withColumn("s", steps).select("store_id", "dept_id", "year", "month", "s.*", "final_units")
    judged = F.date_add(F.last_day(F.make_date("year", "month", F.lit(1))), F.col("days_after"))
    return out.where(judged <= F.lit(newest_load)).withColumn("known_share", safe_ratio(F.col("known_units"), F.col("final_units")))


MONTHLY_UNITS_AS_KNOWN_SQL = """
WITH r AS (
  SELECT s.id, s.item_id, s.dept_id, s.d, s.loaded_at, s.record_id, c.date, c.year, c.month,
         greatest(coalesce(s.sales, 0), 0) AS units, CAST(s.loaded_at AT TIME ZONE 'UTC' AS DATE) AS loaded
  FROM daily_sales s JOIN calendar c ON c.d = s.d
),
a AS (SELECT max(loaded) AS newest, max(date) AS latest FROM r),
n AS (SELECT unnest([1, 7, 30, 90]) AS days_after),
m AS (SELECT r.* FROM r, a WHERE last_day(r.date) <= a.latest),
f AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY id, d ORDER BY loaded_at DESC, record_id DESC) = 1),
k AS (
  SELECT n.days_after, m.id, m.d, m.units FROM m, n WHERE m.loaded <= last_day(m.date) + n.days_after
  QUALIFY row_number() OVER (PARTITION BY n.days_after, m.id, m.d ORDER BY m.loaded_at DESC, m.record_id DESC) = 1
),
t AS (
  SELECT substr(f.id, length(f.item_id) + 2) AS store_id, f.dept_id, f.year, f.month, n.days_after,
         CAST(coalesce(sum(k.units), 0) AS BIGINT) AS known_units, CAST(sum(f.units) AS BIGINT) AS final_units
  FROM f CROSS JOIN n LEFT JOIN k ON k.days_after = n.days_after AND k.id = f.id AND k.d = f.d, a
  WHERE last_day(f.date) + n.days_after <= a.newest
  GROUP BY ALL
)
SELECT store_id, dept_id, year, month, days_after, known_units, final_units,
       CASE WHEN final_units <> 0 THEN known_units / final_units END AS known_share
FROM t
"""


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: the latest load of any of its rows and the latest sales day its current rows cover.

    Both are maxima over per-store groups; current rows cover exactly the
    distinct valid listing days, so the latest sales date needs no
    deduplication, only the broadcast calendar lookup.
    """
    sales = read_daily_sales(spark, data_dir).select("id", "item_id", "d", "loaded_at")
    days = calendar_days(read_calendar(spark, data_dir), "date")
    per = sales.join(days, "d", "left").withColumn("store_id", store_of_listing())
    agg = per.groupBy("store_id").agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.max("date").alias("last_sales_date"),
    )
    return agg.withColumn(
        "lag_days", F.datediff(utc_date("last_loaded_at"), F.col("last_sales_date")).cast("int")
    )


DATA_FRESHNESS_SQL = """
SELECT substr(s.id, length(s.item_id) + 2) AS store_id, max(s.loaded_at) AS last_loaded_at,
       max(c.date) AS last_sales_date,
       CAST(date_diff('day', max(c.date), CAST(max(s.loaded_at) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days
FROM daily_sales s LEFT JOIN calendar c ON c.d = s.d
GROUP BY 1
"""


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price keys delivered with two or more distinct non-NULL prices, with their spread."""
    prices = read_sell_prices(spark, data_dir)
    agg = prices.groupBy("store_id", "item_id", "wm_yr_wk").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("sell_price").alias("n_distinct"),
        F.min("sell_price").alias("min_price"),
        F.max("sell_price").alias("max_price"),
    )
    return agg.where(F.col("n_distinct") >= 2)


PRICE_CONFLICTS_SQL = """
SELECT store_id, item_id, wm_yr_wk, count(*) AS n_rows, count(DISTINCT sell_price) AS n_distinct,
       min(sell_price) AS min_price, max(sell_price) AS max_price
FROM sell_prices GROUP BY 1, 2, 3 HAVING count(DISTINCT sell_price) >= 2
"""


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the validated weekly price from one priced week to the next."""
    prices = clean_weekly_prices(spark, data_dir)
    w = Window.partitionBy("store_id", "item_id").orderBy("wm_yr_wk")
    prev = prices.withColumn("old_price", F.lag("sell_price").over(w))
    changed = prev.where(F.col("old_price").isNotNull() & (F.col("sell_price") != F.col("old_price")))
    return changed.select(
        "store_id", "item_id", "wm_yr_wk", "old_price",
        F.col("sell_price").alias("new_price"),
        (F.col("sell_price") / F.col("old_price") - 1).alias("pct_change"),
    )


PRICE_CHANGE_EVENTS_SQL = f"""
WITH {CLEAN_PRICES_SQL},
l AS (SELECT store_id, item_id, wm_yr_wk, sell_price,
             lag(sell_price) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk) AS old_price FROM cp)
SELECT store_id, item_id, wm_yr_wk, old_price, sell_price AS new_price, sell_price / old_price - 1 AS pct_change
FROM l WHERE old_price IS NOT NULL AND sell_price <> old_price
"""


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks without a usable price inside each store-item price history.

    Calendar weeks are numbered consecutively (a small broadcast table), so
    the number of weeks between two week codes is a difference of numbers.
    """
    prices = clean_weekly_prices(spark, data_dir)
    span = prices.groupBy("store_id", "item_id").agg(
        F.min("wm_yr_wk").alias("first_week"),
        F.max("wm_yr_wk").alias("last_week"),
        F.count(F.lit(1)).alias("priced_weeks"),
    )
    weeks = read_calendar(spark, data_dir).select("wm_yr_wk").distinct()
    numbered = weeks.withColumn("n", F.row_number().over(Window.orderBy("wm_yr_wk")))
    first = F.broadcast(numbered.select(F.col("wm_yr_wk").alias("first_week"), F.col("n").alias("n_first")))
    last = F.broadcast(numbered.select(F.col("wm_yr_wk").alias("last_week"), F.col("n").alias("n_last")))
    out = span.join(first, "first_week").join(last, "last_week")
    n_weeks = (F.col("n_last") - F.col("n_first") + 1).cast("bigint")
    return out.select(
        "store_id", "item_id", "first_week", "last_week",
        n_weeks.alias("weeks"), "priced_weeks", (n_weeks - F.col("priced_weeks")).alias("missing_weeks"),
    )


PRICE_GAPS_SQL = f"""
WITH {CLEAN_PRICES_SQL},
s AS (SELECT store_id, item_id, min(wm_yr_wk) AS first_week, max(wm_yr_wk) AS last_week, count(*) AS priced_weeks
      FROM cp GROUP BY 1, 2)
SELECT s.store_id, s.item_id, s.first_week, s.last_week,
       (SELECT count(DISTINCT wm_yr_wk) FROM calendar c WHERE c.wm_yr_wk BETWEEN s.first_week AND s.last_week) AS weeks,
       s.priced_weeks,
       (SELECT count(DISTINCT wm_yr_wk) FROM calendar c WHERE c.wm_yr_wk BETWEEN s.first_week AND s.last_week) - s.priced_weeks AS missing_weeks
FROM s
"""
