"""Stock levels: how many units of every listing cover a week's sales nearly always.

A listing's usual week comes from the weeks before. How far sales exceed such an
expectation is learnt from past weeks of all listings that sell about as much,
so slow sellers, of which a single history says little, get sound levels too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.columns import clamped_units, store_of_listing
from salescast.operators.cleaning import current_rows
from salescast.operators.joins import weekly_price
from salescast.plans.demand import PROMO_PRICE_RATIO
from salescast.sources.storage import checkpointed, fresh_dir, write_once
from salescast.sources.tables import day_columns_of, read_calendar, read_daily_sales, read_sales_wide, read_sell_prices

CERTAINTY = 0.95
#: Past weeks that are learnt from, and weeks that make up the usual week before each.
LEARNT, USUAL = 26, 8
#: Past weeks are grouped by about equal expectations: groups at most, and weeks in each at least.
CLASSES, CLASS_WEEKS = 20, 200


def listing_weeks(sales: DataFrame, days: DataFrame, first: int) -> DataFrame:
    """Every listing with its first and last day before day ``first``, and its units in the weeks before it, newest week first.

    ``days`` is the calendar with its day number ``day``.
    """
    day = F.when(F.col("day") < first, F.col("day"))
    lives = sales.select("id", "item_id", "d").join(F.broadcast(days.select("d", "day")), "d").groupBy("id").agg(
        F.min("item_id").alias("item_id"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    weeks = LEARNT + USUAL
    recent = days.where((F.col("day") < first) & (F.col("day") >= first - 7 * weeks))
    rows = current_rows(sales.join(F.broadcast(recent.select("d")), "d", "left_semi"), recent, columns=("sales",), calendar_columns=("day",))
    back = F.floor((first - 1 - F.col("day")) / 7)
    units = rows.groupBy("id").agg(F.array(*[F.sum(F.when(back == k, clamped_units()).otherwise(0)) for k in range(weeks)]).alias("units"))
    none = F.array_repeat(F.lit(0).cast("bigint"), weeks)
    return lives.join(units, "id", "left").withColumn("units", F.coalesce("units", none)).withColumn("store_id", store_of_listing())


def promotion_weeks(prices: DataFrame, days: DataFrame, first: int) -> DataFrame:
    """Per store and item, the weeks (0 starts at day ``first``, 1 is the one before) priced well below its median price."""
    near = days.where((F.col("day") < first + 7) & (F.col("day") >= first - 7 * LEARNT))
    parts = near.groupBy("wm_yr_wk", F.floor((first + 6 - F.col("day")) / 7).cast("int").alias("week")).agg(F.count("*").alias("days"))
    parts = F.broadcast(parts)  # at most two rows per week of the calendar
    weekly = weekly_price(prices.join(F.broadcast(near.select("wm_yr_wk").distinct()), "wm_yr_wk", "left_semi")).join(parts, "wm_yr_wk")
    weekly = weekly.groupBy("store_id", "item_id", "week").agg((F.sum(F.col("sell_price") * F.col("days")) / F.sum("days")).alias("price"))
    listing = weekly.groupBy("store_id", "item_id").agg(F.median("price").alias("usual"), F.collect_list(F.struct("week", "price")).alias("weeks"))
    low = F.filter("weeks", lambda w: w["price"] <= F.col("usual") * PROMO_PRICE_RATIO)
    return listing.select("store_id", "item_id", F.transform(low, lambda w: w["week"]).alias("promotions"))


def expectations(listings: DataFrame, first: int, weeks: list[int]) -> DataFrame:
    """What each listing should sell in each of these weeks by the weeks before it, and the units ``sold`` in past ones."""
    rows = listings.withColumn("week", F.explode(F.array(*map(F.lit, weeks)))).withColumn("start", first - 7 * F.col("week"))
    before = F.aggregate(F.slice("units", F.col("week") + 1, USUAL), F.lit(0).cast("bigint"), lambda a, b: a + b)
    alive = F.greatest(F.least(F.col("start") - F.col("first_day"), F.lit(7 * USUAL)), F.lit(7))
    return rows.select(
        "id", "store_id", "start", "first_day", "last_day", F.coalesce(7 * before / alive, F.lit(0.0)).alias("expected"),
        F.coalesce(F.array_contains("promotions", F.col("week")), F.lit(False)).alias("promotion"), F.get("units", F.col("week") - 1).alias("sold"),
    )


def stock_levels(listings: DataFrame, first: int, certainty: float = CERTAINTY) -> DataFrame:
    """The smallest whole numbers that cover the listings' sales of the week from day ``first`` with the given certainty."""
    past = expectations(listings, first, list(range(1, LEARNT + 1)))
    past = past.where((F.col("first_day") < F.col("start")) & (F.col("last_day") >= F.col("start") + 6))
    # Two rows: how much more than usual is sold in promotion weeks, and in others.
    lift = past.groupBy("promotion").agg(F.try_divide(F.sum("sold"), F.sum("expected")).alias("lift"))
    lifted = lambda rows: rows.join(F.broadcast(lift), "promotion", "left").withColumn("expected", F.col("expected") * F.coalesce("lift", F.lit(1.0)))
    past = checkpointed(lifted(past).select("expected", "sold"))
    classes = min(CLASSES, past.count() // CLASS_WEEKS)
    edges = past.agg(F.percentile_approx("expected", [i / classes for i in range(1, classes)], 10_000)).first()[0] if classes > 1 else []
    kind = sum([(F.col("expected") > edge).cast("int") for edge in sorted(set(edges))], F.lit(0))
    spread = F.sqrt(F.col("expected") + 1)
    margins = past.groupBy(kind.alias("kind")).agg(F.percentile_approx((F.col("sold") - F.col("expected")) / spread, certainty, 10_000).alias("margin"))
    ahead = lifted(expectations(listings, first, [0])).withColumn("kind", kind).join(F.broadcast(margins), "kind", "left")
    level = F.floor(F.col("expected") + F.coalesce("margin", F.lit(0.0)) * spread + 1e-9)
    return ahead.select("id", "store_id", F.greatest(level, F.lit(0)).cast("bigint").alias("level"))


def weekly_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that cover the first week of the wide delivery with 95 % certainty, beside what was sold in it.

    Levels come from the daily feed before that week and from shelf prices, which
    are planned ahead. One row per delivered listing with a history; the table is written.
    """
    wide = read_sales_wide(spark, data_dir)
    first = min(int(d[2:]) for d in day_columns_of(wide))
    week = [clamped_units(d) for d in day_columns_of(wide) if int(d[2:]) < first + 7]
    sold = wide.dropDuplicates(["id"]).select("id", sum(week).cast("bigint").alias("sold"))
    days = read_calendar(spark, data_dir).select("d", F.substring("d", 3, 9).cast("int").alias("day"), "wm_yr_wk")
    promotions = promotion_weeks(read_sell_prices(spark, data_dir), days, first)
    listings = checkpointed(listing_weeks(read_daily_sales(spark, data_dir), days, first).join(promotions, ["store_id", "item_id"], "left"))
    levels = stock_levels(listings, first).join(sold, "id").withColumn("covered", F.col("sold") <= F.col("level"))
    return spark.read.parquet(write_once(levels, fresh_dir(spark, "stock_levels")))
