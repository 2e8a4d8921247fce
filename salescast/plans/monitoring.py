"""How a saved model does month by month, and why it predicts what it does."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.columns import month_index
from salescast.operators.contributions import explained
from salescast.operators.metrics import ape
from salescast.operators.tuning import DEFAULT_SEED, finite_predictions
from salescast.plans.exploration import build_daily_fact_frame
from salescast.plans.features import FEATURE_INPUTS, LABEL, MONTH_KEY, TEST_FROM, fit_feature_model
from salescast.plans.forecasting import last_month_index
from salescast.plans.modeling import train_model
from salescast.sources.storage import checkpointed, fresh_dir, write_once

WATCHED = ["sell_price", "snap", "lag_1"]


def drift(rows: DataFrame, inputs: list[str] = WATCHED, test_from: int = TEST_FROM) -> DataFrame:
    """Per month from ``test_from`` on, how far each input has moved from the same calendar month of earlier years.

    The measure is the largest gap between the two cumulative distributions (Kolmogorov-Smirnov), from 0
    for equal ones to 1 for ranges apart. NULL inputs don't count; without rows on either side it is NULL.
    """
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("input"), F.round(F.col(c).cast("double"), 6).alias("value")) for c in inputs]))
    counts = rows.select("year", "month", value.alias("v")).select("year", "month", "v.*").where("value IS NOT NULL")
    counts = counts.groupBy("year", "month", "input", "value").agg(F.count("*").alias("n"))
    now = counts.where(F.col("year") >= test_from).select("year", "month", "input", "value", "n", F.lit(0).alias("before"))
    earlier = counts.where(F.col("year") < test_from).groupBy("month", "input", "value").agg(F.sum("n").alias("before"))
    months = rows.where(F.col("year") >= test_from).select("year", "month").distinct()
    earlier = months.join(earlier, "month").select("year", "month", "input", "value", F.lit(0).alias("n"), "before")
    both = now.unionByName(earlier).groupBy("year", "month", "input", "value").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    group = Window.partitionBy("year", "month", "input")
    share = lambda c: F.try_divide(F.sum(c).over(group.orderBy("value")), F.sum(c).over(group))
    gaps = both.select("year", "month", "input", F.abs(share("n") - share("before")).alias("gap"))
    return months.join(gaps.groupBy("year", "month").agg(*[F.max(F.when(F.col("input") == c, F.col("gap"))).alias(f"drift_{c}") for c in inputs]), ["year", "month"], "left")


def watched_months(model: RandomForestRegressionModel, table: DataFrame) -> DataFrame:
    """Error of the model, error of repeating the last month, and drift of the inputs, per month of the test years."""
    scored = model.transform(table.where(F.col("year") >= TEST_FROM))
    miss = lambda forecast: F.avg(F.when(F.col(LABEL) != 0, ape(F.exp(LABEL), F.exp(forecast))))
    errors = scored.groupBy("year", "month").agg(
        F.count("*").alias("series"), miss("prediction").alias("model_mape"), miss("lag_1").alias("last_month_mape")
    )
    known = table.select("year", "month", "sell_price", "snap", F.expr("nullif(lag_1, 0)").alias("lag_1"))  # 0 stands for a missing month
    return errors.join(drift(known), ["year", "month"])


def forest_and_features(spark: SparkSession, data_dir: str, models_dir: str | None, run_dir: str, seed: int) -> tuple[str, DataFrame]:
    """Where the saved forest is, and the feature table it reads. Without ``models_dir``, a forest is trained and saved first."""
    fact = build_daily_fact_frame(spark, data_dir)
    if models_dir:
        return f"{models_dir}/forest/model", checkpointed(PipelineModel.load(f"{models_dir}/feature_model").transform(fact))
    _, table = fit_feature_model(fact)
    return train_model(spark, "forest", table, seed=seed, run_dir=f"{run_dir}/forest").model_path, table


def monitor_saved_model(spark: SparkSession, data_dir: str, models_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Follow the saved forest through the complete months of the test years, and write the table.

    ``models_dir`` is the run folder of an earlier ``select_model``, and nothing is
    fitted then; without it, a forest is trained on the daily feed and saved first.
    """
    run_dir = fresh_dir(spark, "monitoring")
    path, table = forest_and_features(spark, data_dir, models_dir, run_dir, seed)
    complete = table.where(month_index() <= last_month_index(spark, data_dir))
    return spark.read.parquet(write_once(watched_months(RandomForestRegressionModel.load(path), complete), f"{run_dir}/months"))


def explain_forest_predictions(spark: SparkSession, data_dir: str, models_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """How far each input raised or lowered the saved forest's prediction of every test month, on the log scale.

    A prediction is ``base``, the same for all months, plus the ``by_`` columns. The table
    is written. ``models_dir`` is as for ``monitor_saved_model``.
    """
    run_dir = fresh_dir(spark, "explanations")
    path, table = forest_and_features(spark, data_dir, models_dir, run_dir, seed)
    scored = finite_predictions(RandomForestRegressionModel.load(path).transform(table.where(F.col("year") >= TEST_FROM)))
    # The work per row is large and the rows are few, so they are dealt to all cores.
    rows = scored.select(*MONTH_KEY, "prediction", *[c for c in FEATURE_INPUTS if c not in MONTH_KEY])
    rows = rows.repartition(spark.sparkContext.defaultParallelism, *MONTH_KEY)
    found = explained(rows, spark.read.parquet(f"{path}/data"), FEATURE_INPUTS, [*MONTH_KEY, "prediction"])
    return spark.read.parquet(write_once(found, f"{run_dir}/explained"))
