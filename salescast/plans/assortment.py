"""Which items a store should list next, by what they would sell there.

On a log scale, the units of an item in a store are taken as the item's level
plus the store's strength in the item's department. Both are learnt without the
pair that they judge, so the estimates can be tested on pairs that are listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.plans.common import current_daily
from salescast.sources.storage import checkpointed, fresh_dir, write_once

#: A store's strength in a department counts as if it had this many more items without any.
CAUTION = 2


def ranked(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Number the rows of each group from 1 in this order. A group may be of any size: tasks hold ranges of it."""
    ranges = checkpointed(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    starts = counts.select(group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(starts, [group, "_range"]).withColumn("rank", (F.col("_start") + F.col("_place")).cast("int")).drop("_range", "_place", "_start")


def expected_units(pairs: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``units_per_day`` and ``expected_units`` to pairs of ``store_id`` and ``item_id``.

    ``listed`` has the units per day and the ``dept_id`` of every listed pair. What a
    pair sold has no influence on its own expectation. An item that no other
    store lists is taken for an average one of its department.
    """
    known = listed.withColumn("y", F.log1p("units_per_day"))
    items = known.groupBy("item_id").agg(F.min("dept_id").alias("dept_id"), F.avg("y").alias("mean"), F.count("*").alias("stores"))
    depts = items.groupBy("dept_id").agg(F.sum("mean").alias("dept_sum"), F.count("*").alias("dept_items"))
    known = known.drop("dept_id").join(items, "item_id").withColumn("over", F.when(F.col("stores") > 1, F.col("y") - F.col("mean")))
    strength = known.groupBy("store_id", "dept_id").agg(F.sum("over").alias("over_sum"), F.count("over").alias("over_items"))
    # The strength of a store by its other items alone; the item's level then is free of what the judged pair sold.
    others = lambda total, own: F.coalesce(total, F.lit(0.0)) - F.coalesce(own, F.lit(0.0))
    number = F.coalesce("over_items", F.lit(0)) - F.col("over").isNotNull().cast("int")
    known = known.join(strength, ["store_id", "dept_id"]).withColumn("level", F.col("y") - others(F.col("over_sum"), F.col("over")) / (number + CAUTION))
    levels = known.groupBy("item_id").agg(F.sum("level").alias("level_sum"))

    own = known.select("store_id", "item_id", "units_per_day", "over", "level")
    rows = pairs.join(own, ["store_id", "item_id"], "left").join(items, "item_id").join(levels, "item_id")
    rows = rows.join(strength, ["store_id", "dept_id"], "left").join(depts, "dept_id", "left")
    elsewhere = F.col("stores") - F.col("level").isNotNull().cast("int")
    average = F.coalesce(F.try_divide(F.col("dept_sum") - F.col("mean"), F.col("dept_items") - 1), F.lit(0.0))
    level = F.coalesce(F.try_divide(others(F.col("level_sum"), F.col("level")), elsewhere), average)
    there = others(F.col("over_sum"), F.col("over")) / (number + CAUTION)
    return rows.select("store_id", "item_id", "units_per_day", F.greatest(F.expm1(level + there), F.lit(0.0)).alias("expected_units"))


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store with every item that is sold anywhere on the latest day: units per day, expected and actual, and each store's ranking.

    ``rank`` orders a store's items that it has never carried, most promising first. The table is written.
    """
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"), calendar_columns=("date",))
    listed = checkpointed(rows.groupBy("store_id", "item_id").agg(
        F.min("dept_id").alias("dept_id"), F.avg("units").alias("units_per_day"), F.max("date").alias("last_date")
    ))
    latest = listed.agg(F.max("last_date")).first()[0]
    stores = [r["store_id"] for r in listed.select("store_id").distinct().collect()]  # one text per store of the chain
    sold = listed.where(F.col("last_date") == F.lit(latest)).select("item_id").distinct()
    pairs = sold.withColumn("store_id", F.explode(F.lit(stores).cast("array<string>")))
    found = checkpointed(expected_units(pairs, listed))
    new = ranked(found.where("units_per_day IS NULL"), "store_id", [F.desc("expected_units"), F.asc("item_id")])
    out = found.where("units_per_day IS NOT NULL").withColumn("rank", F.lit(None).cast("int")).unionByName(new)
    out = out.select("store_id", "item_id", F.col("units_per_day").isNotNull().alias("listed"), "units_per_day", "expected_units", "rank")
    return spark.read.parquet(write_once(out, fresh_dir(spark, "assortment")))
