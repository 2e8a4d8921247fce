"""Demand behaviour: benefit days, events, promotions, prices, runs and trends.

Each job reduces the daily rows to a small grain before any window runs.
Windows are keyed by listing, or by store and department over a gap-filled
day spine; neither key lets one task hold a growing share of the data: a
listing has at most one row per day, and a store-department series one row
per day of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.columns import safe_ratio, snap_for_state, state_of_store
from salescast.operators.joins import shuffled
from salescast.operators.validation import clean_prices, tag_prices
from salescast.plans.common import CURRENT_ROWS_SQL, current_daily, latest_sales_date
from salescast.sources.tables import read_calendar, read_sell_prices

# A week is a promotion week when its price is at most this share of the regular price.
PROMO_PRICE_RATIO = 0.85
ROLLING_DAYS = 28
ANOMALY_SIGMAS = 3.0


def snap_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per listing-day on the state's benefit days against other days, per state and category."""
    rows = current_daily(
        spark, data_dir, columns=("item_id", "cat_id", "sales"),
        calendar_columns=("snap_NRT", "snap_CTR", "snap_STH"),
    )
    rows = rows.withColumn("state_id", state_of_store(F.col("store_id")))
    benefit = F.coalesce(snap_for_state(F.col("state_id")) == 1, F.lit(False))
    agg = rows.groupBy("state_id", "cat_id").agg(
        F.avg(F.when(benefit, F.col("units"))).alias("mean_snap"),
        F.avg(F.when(~benefit, F.col("units"))).alias("mean_other"),
    )
    return agg.withColumn("uplift", safe_ratio(F.col("mean_snap"), F.col("mean_other")) - 1)


SNAP_UPLIFT_SQL = f"""
WITH {CURRENT_ROWS_SQL},
b AS (
  SELECT split_part(store, '_', 1) AS state_id, cat_id, units,
         coalesce(CASE split_part(store, '_', 1) WHEN 'NRT' THEN snap_NRT WHEN 'CTR' THEN snap_CTR
                  WHEN 'STH' THEN snap_STH END = 1, false) AS benefit
  FROM cur
),
a AS (
  SELECT state_id, cat_id, avg(CASE WHEN benefit THEN units END) AS mean_snap,
         avg(CASE WHEN NOT benefit THEN units END) AS mean_other
  FROM b GROUP BY 1, 2
)
SELECT *, CASE WHEN mean_other IS NULL OR mean_other = 0 OR mean_snap IS NULL THEN NULL
               ELSE mean_snap / mean_other - 1 END AS uplift
FROM a
"""


def event_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per listing-day on each calendar event against event-free days, per department.

    Event days are rare, so only their rows are exploded (one row per
    distinct event name of the day); the per-department base is one more
    aggregate over the same scan.
    """
    rows = current_daily(
        spark, data_dir, columns=("item_id", "dept_id", "sales"),
        calendar_columns=("event_name_1", "event_name_2"),
    )
    events = F.array_compact(F.array_distinct(F.array("event_name_1", "event_name_2")))
    rows = rows.withColumn("events", events)
    base = (
        rows.where(F.size("events") == 0)
        .groupBy("dept_id")
        .agg(F.avg("units").alias("base_mean"))
    )
    on_event = (
        rows.where(F.size("events") > 0)
        .select("dept_id", "units", F.explode("events").alias("event_name"))
        .groupBy("event_name", "dept_id")
        .agg(F.avg("units").alias("event_mean"))
    )
    out = on_event.join(base, "dept_id", "left")
    return out.select(
        "event_name", "dept_id", "event_mean", "base_mean",
        safe_ratio(F.col("event_mean"), F.col("base_mean")).alias("ratio"),
    )


EVENT_DAY_EFFECT_SQL = f"""
WITH {CURRENT_ROWS_SQL},
ev AS (
  SELECT event_name_1 AS event_name, dept_id, units FROM cur WHERE event_name_1 IS NOT NULL
  UNION ALL
  SELECT event_name_2, dept_id, units FROM cur
  WHERE event_name_2 IS NOT NULL AND (event_name_1 IS NULL OR event_name_2 <> event_name_1)
),
e AS (SELECT event_name, dept_id, avg(units) AS event_mean FROM ev GROUP BY 1, 2),
b AS (SELECT dept_id, avg(units) AS base_mean FROM cur WHERE event_name_1 IS NULL AND event_name_2 IS NULL GROUP BY 1)
SELECT e.event_name, e.dept_id, e.event_mean, b.base_mean,
       CASE WHEN b.base_mean IS NULL OR b.base_mean = 0 THEN NULL ELSE e.event_mean / b.base_mean END AS ratio
FROM e LEFT JOIN b USING (dept_id)
"""


def _daily_spine(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Every date from each group's first to its last date, with units (0 when none).

    Each day with rows also yields the days up to the next one, so the daily
    feed is read once and nothing is joined back.
    """
    following = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("date"))
    days = daily.withColumn("_until", until).withColumn("_day", F.explode(F.sequence("date", "_until")))
    units = F.when(F.col("_day") == F.col("date"), F.col("units")).otherwise(0).cast("bigint")
    return days.select(*keys, F.col("_day").alias("date"), units.alias("units"))


def rolling_28d_sales(spark: SparkSession, data_dir: str, days: int = ROLLING_DAYS) -> DataFrame:
    """Daily units and trailing ``days``-day units per store and department."""
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"), calendar_columns=("date",))
    keys = ["store_id", "dept_id"]
    daily = rows.groupBy(*keys, "date").agg(F.sum("units").alias("units"))
    filled = _daily_spine(daily, keys)
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(-(days - 1), 0)
    return filled.select(*keys, "date", "units", F.sum("units").over(w).cast("bigint").alias("units_28d"))


ROLLING_28D_SALES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
d AS (SELECT store AS store_id, dept_id, date, sum(units) AS units FROM cur GROUP BY 1, 2, 3),
r AS (SELECT store_id, dept_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY 1, 2),
s AS (SELECT store_id, dept_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM r),
f AS (SELECT s.store_id, s.dept_id, s.date, CAST(coalesce(d.units, 0) AS BIGINT) AS units
      FROM s LEFT JOIN d USING (store_id, dept_id, date))
SELECT store_id, dept_id, date, units,
       CAST(sum(units) OVER (PARTITION BY store_id, dept_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS BIGINT) AS units_28d
FROM f
"""


def sales_anomalies(spark: SparkSession, data_dir: str, days: int = ROLLING_DAYS,
                    sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Store days whose units lie more than ``sigmas`` population standard
    deviations from the mean of the previous ``days`` days."""
    rows = current_daily(spark, data_dir, columns=("item_id", "sales"), calendar_columns=("date",))
    daily = rows.groupBy("store_id", "date").agg(F.sum("units").alias("units"))
    filled = _daily_spine(daily, ["store_id"])
    w = Window.partitionBy("store_id").orderBy("date").rowsBetween(-days, -1)
    stats = filled.select(
        "store_id", "date", "units",
        F.count("units").over(w).alias("n_prev"),
        F.avg("units").over(w).alias("mean_28"),
        F.stddev_pop("units").over(w).alias("sd_28"),
    )
    hits = stats.where(
        (F.col("n_prev") == days) & (F.col("sd_28") > 0)
        & (F.abs(F.col("units") - F.col("mean_28")) > sigmas * F.col("sd_28"))
    )
    return hits.select(
        "store_id", "date", "units", "mean_28", "sd_28",
        ((F.col("units") - F.col("mean_28")) / F.col("sd_28")).alias("z"),
    )


SALES_ANOMALIES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
d AS (SELECT store AS store_id, date, sum(units) AS units FROM cur GROUP BY 1, 2),
r AS (SELECT store_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY 1),
s AS (SELECT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM r),
f AS (SELECT s.store_id, s.date, CAST(coalesce(d.units, 0) AS BIGINT) AS units FROM s LEFT JOIN d USING (store_id, date)),
w AS (
  SELECT store_id, date, units,
         count(units) OVER win AS n_prev, avg(units) OVER win AS mean_28, stddev_pop(units) OVER win AS sd_28
  FROM f WINDOW win AS (PARTITION BY store_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT store_id, date, units, mean_28, sd_28, (units - mean_28) / sd_28 AS z
FROM w WHERE n_prev = 28 AND sd_28 > 0 AND abs(units - mean_28) > 3 * sd_28
"""


def zero_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days without sales for every listing."""
    rows = current_daily(spark, data_dir, columns=("item_id", "sales"), calendar_columns=())
    agg = rows.groupBy("id", "store_id", "item_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.when(F.col("units") == 0, 1).otherwise(0)).cast("bigint").alias("zero_days"),
    )
    return agg.withColumn("zero_share", F.col("zero_days") / F.col("days"))


ZERO_SALES_SHARE_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT id, store AS store_id, item_id, count(*) AS days,
       CAST(sum(CASE WHEN units = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_days,
       sum(CASE WHEN units = 0 THEN 1 ELSE 0 END) / count(*) AS zero_share
FROM cur GROUP BY 1, 2, 3
"""


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sales day, length, total units and activity of every listing.

    A listing is active when its last day is the latest day of all current
    rows; that single date is computed first and enters the plan as a literal.
    """
    rows = current_daily(spark, data_dir, columns=("item_id", "sales"), calendar_columns=("date",))
    per = rows.groupBy("id", "store_id", "item_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("units").cast("bigint").alias("total_units"),
    )
    latest = latest_sales_date(spark, data_dir)
    return per.select(
        "id", "store_id", "item_id", "first_date", "last_date", "days", "total_units",
        (F.col("last_date") == F.lit(latest)).alias("active"),
    )


LISTING_LIFECYCLE_SQL = f"""
WITH {CURRENT_ROWS_SQL},
p AS (SELECT id, store AS store_id, item_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
             CAST(sum(units) AS BIGINT) AS total_units FROM cur GROUP BY 1, 2, 3)
SELECT p.*, p.last_date = (SELECT max(date) FROM cur) AS active FROM p
"""


def longest_zero_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest stretch of consecutive zero-sales days per listing (earliest when tied).

    Gaps and islands: among a listing's zero days in date order, the date
    minus the number of zero days so far is constant exactly within a run of consecutive
    dates, so runs become groups without any per-listing loop. A missing
    date breaks the constant, ending the run.
    """
    rows = current_daily(spark, data_dir, columns=("item_id", "sales"), calendar_columns=("date",))
    zero = F.col("units") == 0
    w = Window.partitionBy("id").orderBy("date")
    # Days with sales share one group without an island and without length, so every listing keeps a row.
    island = F.when(zero, F.date_sub(F.col("date"), F.count_if(zero).over(w).cast("int")))
    day = F.when(zero, F.col("date"))
    runs = (
        rows.select("id", "date", island.alias("island"), day.alias("day"))
        .groupBy("id", "island")
        .agg(F.count("day").cast("int").alias("len"), F.min("day").alias("start"), F.max("day").alias("end"))
    )
    out = runs.groupBy("id").agg(
        F.max_by(F.struct("len", "start", "end"), F.struct(F.col("len"), -F.unix_date("start"))).alias("b")
    )
    return out.select(
        "id",
        F.coalesce(F.col("b.len"), F.lit(0)).alias("run_length"),
        F.col("b.start").alias("run_start"),
        F.col("b.end").alias("run_end"),
    )


LONGEST_ZERO_RUN_SQL = f"""
WITH {CURRENT_ROWS_SQL},
z AS (SELECT id, date, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS island
      FROM cur WHERE units = 0),
r AS (SELECT id, island, CAST(count(*) AS INTEGER) AS len, min(date) AS s, max(date) AS e FROM z GROUP BY 1, 2),
b AS (SELECT id, len, s, e FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY len DESC, s) AS rn FROM r) WHERE rn = 1)
SELECT i.id, coalesce(b.len, 0) AS run_length, b.s AS run_start, b.e AS run_end
FROM (SELECT DISTINCT id FROM cur) i LEFT JOIN b USING (id)
"""


def clean_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated prices: one usable price per store, item and week."""
    tagged = tag_prices(read_sell_prices(spark, data_dir), read_calendar(spark, data_dir))
    return shuffled(clean_prices(tagged))


# DuckDB: validated prices, one row per key with its smallest usable price.
CLEAN_PRICES_SQL = """
cp AS (
  SELECT store_id, item_id, wm_yr_wk, min(sell_price) AS sell_price, count(DISTINCT sell_price) AS n_prices
  FROM sell_prices WHERE sell_price > 0 AND wm_yr_wk IN (SELECT wm_yr_wk FROM calendar)
  GROUP BY 1, 2, 3
)"""


def promo_uplift(spark: SparkSession, data_dir: str, ratio: float = PROMO_PRICE_RATIO) -> DataFrame:
    """Mean units per listing-day in promotion weeks against regular weeks, per department.

    A listing's regular price is its most frequent weekly price (ties to the
    higher); promotion weeks are priced at most ``ratio`` times it. Both are
    computed on the weekly price table, which is far smaller than the daily
    rows it is then joined to.
    """
    prices = clean_weekly_prices(spark, data_dir).select("store_id", "item_id", "wm_yr_wk", "sell_price")
    freq = prices.groupBy("store_id", "item_id", "sell_price").agg(F.count(F.lit(1)).alias("n"))
    regular = freq.groupBy("store_id", "item_id").agg(
        F.max_by("sell_price", F.struct("n", "sell_price")).alias("regular_price")
    )
    status = prices.join(regular, ["store_id", "item_id"]).select(
        "store_id", "item_id", "wm_yr_wk", (F.col("sell_price") <= ratio * F.col("regular_price")).alias("promo")
    )
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"), calendar_columns=("wm_yr_wk",))
    tagged = rows.join(shuffled(status), ["store_id", "item_id", "wm_yr_wk"], "inner")
    agg = tagged.groupBy("dept_id").agg(
        F.avg(F.when(F.col("promo"), F.col("units"))).alias("promo_mean"),
        F.avg(F.when(~F.col("promo"), F.col("units"))).alias("regular_mean"),
    )
    return agg.withColumn("uplift", safe_ratio(F.col("promo_mean"), F.col("regular_mean")) - 1)


PROMO_UPLIFT_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {CLEAN_PRICES_SQL},
fr AS (SELECT store_id, item_id, sell_price, count(*) AS n FROM cp GROUP BY 1, 2, 3),
rp AS (SELECT store_id, item_id, sell_price AS regular_price FROM (
         SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY n DESC, sell_price DESC) AS rn FROM fr)
       WHERE rn = 1),
st AS (SELECT cp.store_id, cp.item_id, cp.wm_yr_wk, cp.sell_price <= 0.85 * rp.regular_price AS promo
       FROM cp JOIN rp USING (store_id, item_id)),
t AS (SELECT cur.dept_id, cur.units, st.promo FROM cur
      JOIN st ON st.store_id = cur.store AND st.item_id = cur.item_id AND st.wm_yr_wk = cur.wm_yr_wk),
a AS (SELECT dept_id, avg(CASE WHEN promo THEN units END) AS promo_mean,
             avg(CASE WHEN NOT promo THEN units END) AS regular_mean FROM t GROUP BY 1)
SELECT *, CASE WHEN promo_mean IS NULL OR regular_mean IS NULL OR regular_mean = 0 THEN NULL
               ELSE promo_mean / regular_mean - 1 END AS uplift
FROM a
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-listing price elasticity of weekly units per department.

    Per listing and week: y = ln(1 + units), x = ln(price). The slope of y on
    x after removing each listing's means (a fixed-effects regression) is
    computed from per-listing sums, so each listing's weeks are aggregated
    once and only one small row per listing reaches the department step.
    """
    prices = clean_weekly_prices(spark, data_dir).select("store_id", "item_id", "wm_yr_wk", "sell_price")
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"), calendar_columns=("wm_yr_wk",))
    weekly = rows.groupBy("id", "store_id", "item_id", "dept_id", "wm_yr_wk").agg(F.sum("units").alias("units"))
    pairs = weekly.join(prices, ["store_id", "item_id", "wm_yr_wk"], "inner").select(
        "id", "dept_id", F.log1p("units").alias("y"), F.log("sell_price").alias("x")
    )
    w = Window.partitionBy("id")
    # A constant price has no deviation; its rounded mean could leave a tiny one.
    constant = F.min("x").over(w) == F.max("x").over(w)
    centred = pairs.select(
        "dept_id",
        F.when(constant, 0.0).otherwise(F.col("x") - F.avg("x").over(w)).alias("dx"),
        (F.col("y") - F.avg("y").over(w)).alias("dy"),
    )
    agg = centred.groupBy("dept_id").agg(
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.count(F.lit(1)).alias("pairs"),
    )
    return agg.select("dept_id", safe_ratio(F.col("sxy"), F.col("sxx")).alias("elasticity"), "pairs")


PRICE_ELASTICITY_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {CLEAN_PRICES_SQL},
wk AS (SELECT id, store, item_id, dept_id, wm_yr_wk, sum(units) AS units FROM cur GROUP BY 1, 2, 3, 4, 5),
p AS (SELECT wk.id, wk.dept_id, ln(1 + wk.units) AS y, ln(cp.sell_price) AS x
      FROM wk JOIN cp ON cp.store_id = wk.store AND cp.item_id = wk.item_id AND cp.wm_yr_wk = wk.wm_yr_wk),
c AS (SELECT dept_id, CASE WHEN min(x) OVER (PARTITION BY id) = max(x) OVER (PARTITION BY id) THEN 0
                           ELSE x - avg(x) OVER (PARTITION BY id) END AS dx, y - avg(y) OVER (PARTITION BY id) AS dy FROM p)
SELECT dept_id, CASE WHEN sum(dx * dx) = 0 THEN NULL ELSE sum(dx * dy) / sum(dx * dx) END AS elasticity,
       count(*) AS pairs
FROM c GROUP BY 1
"""
