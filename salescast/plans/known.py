"""A one-month-ahead forecast that learns from, and is tested on, sales figures as they stood at the time.

Late loads and corrections complete a month's figures only weeks after its end. A
model tested on the final figures looks better than it will do in use.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.columns import clamped_units, store_of_listing, utc_date
from salescast.operators.cleaning import calendar_days
from salescast.operators.series import SERIES_KEYS, calendar_lags, fill_months, last_complete_month
from salescast.operators.tuning import DEFAULT_SEED, FOREST_DEFAULT, make_forest, stable_order
from salescast.plans.features import TEST_FROM
from salescast.plans.monthly import FILLED_SQL
from salescast.sources.storage import fresh_dir, write_once
from salescast.sources.tables import read_calendar, read_daily_sales

LAGS = [1, 2, 3]
INPUTS = ["month", "level", "change_2", "change_3"]


def units_as_known(sales: DataFrame, calendar: DataFrame, trained_on: str) -> DataFrame:
    """Monthly units now (``units``), as known on the first day of the month 1, 2 and 3 months later, and on the day ``trained_on``.

    Each listing day counts with its latest record loaded by then. One grouping finds the
    records of all these days, and the feed is shuffled once, as plain records: before it
    there is little to sum up. ``known_at_training`` is NULL if nothing was known; ``latest`` is the month's latest day with a record.
    """
    loaded = utc_date("loaded_at")
    records = sales.select("id", "item_id", "dept_id", "d", "sales", "loaded_at", "record_id").where("d IS NOT NULL")
    records = records.join(calendar_days(calendar, "date", "year", "month"), "d").withColumns(
        {"_units": clamped_units("sales"), "_order": F.struct("loaded_at", "record_id")}
    )
    dates = {f"known_{k}": F.add_months(F.trunc("date", "month"), k) for k in LAGS} | {"known_at_training": F.lit(trained_on).cast("date")}
    known = [F.max_by("_units", F.when(loaded <= date, F.col("_order"))).alias(name) for name, date in dates.items()]
    now = F.max_by(F.struct("item_id", "dept_id", "year", "month", "date", F.col("_units").alias("units")), "_order")
    per_day = records.repartition("id", "d").groupBy("id", "d").agg(now.alias("r"), *known)
    return per_day.select("id", "r.*", *dates).groupBy(store_of_listing().alias("store_id"), "dept_id", "year", "month").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in ["units", *dates]], F.max("date").alias("latest")
    )


def with_known_lags(filled: DataFrame, known: DataFrame) -> DataFrame:
    """Every series and month with the units of the three months before it, as known on its first day."""
    rows = filled.join(known.drop("units"), [*SERIES_KEYS, "year", "month"], "left")
    for k in LAGS:
        rows = calendar_lags(rows, f"known_{k}", [k]).withColumn(f"lag_{k}", F.coalesce(f"lag_{k}", F.lit(0)))
    return rows.select(*SERIES_KEYS, "year", "month", *[f"lag_{k}" for k in LAGS], "units", "known_at_training")


def with_inputs(rows: DataFrame) -> DataFrame:
    """What the model reads: the calendar month, the last month's level, and how the months before differed from it."""
    level = F.log1p("lag_1")
    changes = {f"change_{k}": F.log1p(f"lag_{k}") - level for k in LAGS[1:]}
    return VectorAssembler(inputCols=INPUTS, outputCol="features").transform(rows.withColumns({"level": level, **changes}))


def train_on_known_figures(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, run_dir: str | None = None) -> DataFrame:
    """Forecast every month of the test years from what was known on its first day.

    One forest for all series learns the change from the last month on the years before, with
    inputs as known each month and labels as known when the test years begin. The training table
    (``<run_dir>/training``) and the model (``<run_dir>/model``) are saved. Earlier months have no
    forecast; without any earlier month, the last month's units are the forecast.
    """
    run_dir = run_dir or fresh_dir(spark, "known_figures")
    known = units_as_known(read_daily_sales(spark, data_dir), read_calendar(spark, data_dir), f"{TEST_FROM}-01-01")
    known = spark.read.parquet(write_once(known, f"{run_dir}/known"))
    last = last_complete_month(known.agg(F.max("latest")).first()[0])
    rows = with_known_lags(fill_months(known.select(*SERIES_KEYS, "year", "month", "units"), last), known)
    rows = spark.read.parquet(write_once(rows, f"{run_dir}/months"))

    # A series begins with its first month known at training time: later records add no row.
    begun = F.max("known_at_training").over(Window.partitionBy(*SERIES_KEYS).orderBy("year", "month")).isNotNull()
    training = rows.withColumn("_begun", begun).where(F.col("_begun") & (F.col("year") < TEST_FROM)).select(
        *SERIES_KEYS, "year", "month", *[f"lag_{k}" for k in LAGS], F.coalesce("known_at_training", F.lit(0)).alias("units")
    )
    training = spark.read.parquet(write_once(training, f"{run_dir}/training"))
    change = F.lit(0.0)
    rows = with_inputs(rows)
    if training.take(1):
        labelled = with_inputs(training).withColumn("label", F.log1p("units") - F.col("level"))
        model = make_forest(FOREST_DEFAULT, "features", "label", seed).fit(stable_order(labelled, [*SERIES_KEYS, "year", "month"]))
        model.write().save(f"{run_dir}/model")
        rows, change = model.transform(rows), F.col("prediction")
    forecast = F.greatest(F.expm1(F.col("level") + change), F.lit(0.0))
    out = rows.select(*SERIES_KEYS, "year", "month", *[f"lag_{k}" for k in LAGS], "units", F.when(F.col("year") >= TEST_FROM, forecast).alias("forecast"))
    return spark.read.parquet(write_once(out, f"{run_dir}/forecast"))


# DuckDB: each series and month with the lags as known on its first day.
KNOWN_LAGS_SQL = f"""
WITH {FILLED_SQL},
records AS (
  SELECT s.id, substr(s.id, length(s.item_id) + 2) AS store_id, s.dept_id, s.d, s.loaded_at, s.record_id, greatest(coalesce(s.sales, 0), 0) AS units,
         c.year * 12 + c.month - 1 AS m, date_trunc('month', c.date) AS month_start, CAST(s.loaded_at AT TIME ZONE 'UTC' AS DATE) AS loaded
  FROM daily_sales s JOIN calendar c ON c.d = s.d
),
as_known AS (
  SELECT r.*, k FROM records r CROSS JOIN generate_series(1, 3) g(k) WHERE r.loaded <= r.month_start + to_months(CAST(k AS INTEGER))
  QUALIFY row_number() OVER (PARTITION BY k, r.id, r.d ORDER BY r.loaded_at DESC, r.record_id DESC) = 1
),
lags AS (
  SELECT store_id, dept_id, m + k AS m, {', '.join(f"sum(CASE WHEN k = {k} THEN units END) AS lag_{k}" for k in LAGS)}
  FROM as_known GROUP BY 1, 2, 3
)
SELECT f.store_id, f.dept_id, f.year, f.month, {', '.join(f"CAST(coalesce(lag_{k}, 0) AS BIGINT) AS lag_{k}" for k in LAGS)}, f.units
FROM filled f LEFT JOIN lags USING (store_id, dept_id, m)
"""
