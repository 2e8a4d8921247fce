"""Forecasts of the whole chain, its states, stores, categories and departments that add up.

Planners at each level have a forecast of their own level, made from its own
history; summed up, these never agree. Reconciling them changes every forecast as
little as possible until they do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.columns import state_of_store
from salescast.operators.hierarchy import HIERARCHY_COLUMNS, SERIES_LEVEL, at_levels, reconciled
from salescast.operators.series import SERIES_KEYS
from salescast.operators.smoothing import monthly_arrays, smoothing_forecast
from salescast.operators.tuning import DEFAULT_SEED
from salescast.plans.forecasting import HORIZON, chosen_model, forecast_frame, history
from salescast.sources.storage import fresh_dir, write_once
from salescast.sources.tables import read_daily_sales


def base_forecasts(series: DataFrame, forecast: DataFrame, last_m: int, horizon: int = HORIZON) -> DataFrame:
    """A forecast ``base`` for every group of every level, none of them made from others.

    ``series`` has monthly ``units`` per store and department with the
    HIERARCHY_COLUMNS, ``forecast`` the forecasts of those series. Groups above
    get a seasonal smoothing of their own summed history.
    """
    months = at_levels(series, ["year", "month"], [F.sum("units").alias("units")]).where(F.col("level") != SERIES_LEVEL)
    keys = ["level", *HIERARCHY_COLUMNS]
    above = smoothing_forecast(monthly_arrays(months, keys, last_m), keys, horizon)
    places = series.select(*HIERARCHY_COLUMNS).distinct()
    own = forecast.join(places, SERIES_KEYS).withColumn("level", F.lit(SERIES_LEVEL))
    columns = [*keys, "year", "month", "step", F.col("forecast").alias("base")]
    return own.select(*columns).unionByName(above.select(*columns))


def hierarchical_reconciliation(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, models_dir: str | None = None) -> DataFrame:
    """The 24-month forecasts of every hierarchy level, made to add up and written.

    ``models_dir`` is the run folder of an earlier ``select_model``; without it, models are trained first.
    """
    run_dir = fresh_dir(spark, "reconciled_forecast")
    selection = chosen_model(spark, data_dir, seed, f"{run_dir}/selection", models_dir)
    filled, last_m = history(spark, data_dir)
    forecast = spark.read.parquet(write_once(forecast_frame(spark, data_dir, selection, hist=(filled, last_m)), f"{run_dir}/series_forecast"))
    categories = read_daily_sales(spark, data_dir).groupBy("dept_id").agg(F.min("cat_id").alias("cat_id"))
    series = filled.join(categories, "dept_id").withColumn("state_id", state_of_store(F.col("store_id")))
    out = reconciled(base_forecasts(series, forecast, last_m), ["year", "month"])
    write_once(out.select("level", *HIERARCHY_COLUMNS, "year", "month", "step", "series", "base", "forecast"), f"{run_dir}/forecast")
    return spark.read.parquet(f"{run_dir}/forecast")
