"""Train, tune, save, compare and reload the forecasting models.

Both learners predict log monthly sales from the eight feature-table inputs.
Years before 2014 train the search, 2014 validates it, and the chosen
setting is refit on every year before 2015; 2015 on is the test set. Fitted
models, trial tables and scored test rows are written under a run folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.learners import TunedBoostedTrees, TunedForest
from salescast.operators.metrics import ape
from salescast.operators.tuning import (
    BOOSTED_TRIAL_COLUMNS,
    DEFAULT_SEED,
    FOREST_TRIAL_COLUMNS,
    SearchResult,
    finite_predictions,
    stable_order,
    trial_table,
)
from salescast.plans.exploration import build_daily_fact_frame
from salescast.plans.features import (
    FEATURE_INPUTS,
    LABEL,
    MONTH_KEY,
    TEST_FROM,
    VALIDATION_FROM,
    feature_table,
    fit_feature_model,
    rebuilt_features,
)
from salescast.sources.literal import literal_table
from salescast.sources.storage import checkpointed, fresh_dir, write_once

SCORED_VIEW = "boosted_scored"

LEARNERS = {
    "forest": (TunedForest, FOREST_TRIAL_COLUMNS, RandomForestRegressionModel),
    "boosted": (TunedBoostedTrees, BOOSTED_TRIAL_COLUMNS, GBTRegressionModel),
}


@dataclass
class TrainedModel:
    name: str
    model: object
    result: SearchResult
    trials: DataFrame
    scored: DataFrame
    model_path: str
    run_dir: str


def training_rows(table: DataFrame) -> DataFrame:
    """Key, label and feature vector, in a fixed partitioning and order, stored once for the repeated fits."""
    rows = table.select(*MONTH_KEY, LABEL, "features")
    return checkpointed(stable_order(rows, MONTH_KEY))


def train_model(
    spark: SparkSession,
    kind: str,
    table: DataFrame,
    seed: int = DEFAULT_SEED,
    run_dir: str | None = None,
    n_trials: int | None = None,
) -> TrainedModel:
    """Search, refit on all years before the test years, save, and score the test years."""
    estimator, columns, _ = LEARNERS[kind]
    run_dir = run_dir or fresh_dir(spark, f"{kind}_model")
    rows = training_rows(table)
    year = F.col("year")
    learner = estimator(labelCol=LABEL, seed=seed, timeCol="year", validationFrom=VALIDATION_FROM)
    if n_trials is not None:
        learner.setParams(numTrials=n_trials)
    result = learner.search(rows.where(year < TEST_FROM))
    model = learner.refit(rows.where(year < TEST_FROM), result.settings[result.best])
    model_path = f"{run_dir}/model"
    model.write().save(model_path)
    trials = trial_table(spark, result, columns)
    write_once(trials, f"{run_dir}/trials")
    scored = finite_predictions(model.transform(rows.where(year >= TEST_FROM)))
    scored = scored.select(*MONTH_KEY, LABEL, "prediction")
    write_once(scored, f"{run_dir}/scored")
    return TrainedModel(kind, model, result, spark.read.parquet(f"{run_dir}/trials"),
                        spark.read.parquet(f"{run_dir}/scored"), model_path, run_dir)


def saved_model(spark: SparkSession, kind: str, run_dir: str) -> TrainedModel:
    """What ``train_model`` wrote to ``run_dir``; nothing is fitted."""
    return TrainedModel(kind, LEARNERS[kind][2].load(f"{run_dir}/model"), None, spark.read.parquet(f"{run_dir}/trials"),
                        spark.read.parquet(f"{run_dir}/scored"), f"{run_dir}/model", run_dir)


def forest_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every random-forest search trial: setting, validation MAPE, and the chosen one."""
    return train_model(spark, "forest", feature_table(spark, data_dir)).trials


def boosted_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boosted-trees search trial: setting, validation MAPE, and the chosen one."""
    return train_model(spark, "boosted", feature_table(spark, data_dir)).trials


def train_forest_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned, refit and saved random forest; its log-scale predictions for the test years."""
    return train_model(spark, "forest", feature_table(spark, data_dir)).scored


def train_boosted_forecaster(spark: SparkSession, data_dir: str, view_name: str = SCORED_VIEW) -> DataFrame:
    """Tuned, refit and saved boosted trees; test-year predictions, also exposed to SQL as ``view_name``."""
    scored = train_model(spark, "boosted", feature_table(spark, data_dir)).scored
    scored.createOrReplaceTempView(view_name)
    return scored


def last_month_scored(table: DataFrame) -> DataFrame:
    """The yardstick: predict each test month's log sales by the previous row's (``lag_1``)."""
    test = table.where(F.col("year") >= TEST_FROM)
    return test.select(*MONTH_KEY, LABEL, F.col("lag_1").alias("prediction"))


def compare_models(scored_by_name: dict[str, DataFrame]) -> DataFrame:
    """MAPE of each candidate on its test rows with a non-zero label, in logs and in units.

    Candidates' scored rows are stacked and scored in one grouped
    aggregation; the best is the lowest unit-scale MAPE, ties by name.
    """
    stacked = None
    for name, df in scored_by_name.items():
        part = df.select(F.lit(name).alias("model"), F.col(LABEL).alias("label"), "prediction")
        stacked = part if stacked is None else stacked.unionByName(part)
    scored = stacked.where(F.col("label") != 0)
    agg = scored.groupBy("model").agg(
        F.avg(ape(F.col("label"), F.col("prediction"))).alias("mape_log"),
        F.avg(ape(F.exp("label"), F.exp("prediction"))).alias("mape_units"),
        F.count(F.lit(1)).alias("rows_scored"),
    )
    # The comparison has one row per candidate, so ranking it needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.col("mape_units").asc_nulls_last(), F.col("model")))
    return agg.withColumn("best", rank == 1)


@dataclass
class Selection:
    table: DataFrame
    best: str
    models: dict[str, TrainedModel]
    features: DataFrame


def select_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, run_dir: str | None = None,
                 table: DataFrame | None = None) -> Selection:
    """Train both learners, compare them with the last-month yardstick, write the comparison."""
    run_dir = run_dir or fresh_dir(spark, "model_selection")
    if table is None:
        stages, table = fit_feature_model(build_daily_fact_frame(spark, data_dir))
        stages.write().save(f"{run_dir}/feature_model")
    # Both searches are independent jobs; submitted together, one fills the gaps of the other.
    with ThreadPool(len(LEARNERS)) as pool:
        trained = pool.map(lambda k: train_model(spark, k, table, seed=seed, run_dir=f"{run_dir}/{k}"), LEARNERS)
    models = {m.name: m for m in trained}
    scored = {k: m.scored for k, m in models.items()}
    scored["last_month"] = last_month_scored(table)
    write_once(compare_models(scored), f"{run_dir}/comparison")
    comparison = spark.read.parquet(f"{run_dir}/comparison")
    best = comparison.where("best").first()["model"]
    return Selection(comparison, best, models, table)


def saved_selection(spark: SparkSession, data_dir: str, run_dir: str) -> Selection:
    """What ``select_model`` wrote to ``run_dir``, with the features of the folder's data as they are now."""
    models = {k: saved_model(spark, k, f"{run_dir}/{k}") for k in ("forest", "boosted")}
    comparison = spark.read.parquet(f"{run_dir}/comparison")
    features = checkpointed(rebuilt_features(spark, data_dir, f"{run_dir}/feature_model"))
    return Selection(comparison, comparison.where("best").first()["model"], models, features)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest, boosted trees and the last-month yardstick compared on the test years."""
    return select_model(spark, data_dir).table.select("model", "mape_log", "mape_units", "rows_scored", "best")


def rescore_saved_model(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Reload the saved forest and score the test rows again beside the fitted model's predictions.

    ``models_dir`` is the run folder of an earlier ``select_model``; without it, a forest is trained first.
    """
    if models_dir:
        table = rebuilt_features(spark, data_dir, f"{models_dir}/feature_model")
        trained = saved_model(spark, "forest", f"{models_dir}/forest")
    else:
        table = feature_table(spark, data_dir)
        trained = train_model(spark, "forest", table)
    reloaded = RandomForestRegressionModel.load(trained.model_path)
    test = table.where(F.col("year") >= TEST_FROM)
    again = reloaded.transform(test).select(*MONTH_KEY, F.col("prediction").alias("prediction_reloaded"))
    return trained.scored.select(*MONTH_KEY, "prediction").join(again, MONTH_KEY, "inner")


def feature_importance(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """Share of the refit forest's split gain contributed by each input.

    ``models_dir`` is the run folder of an earlier ``select_model``; without it, a forest is trained first.
    """
    if models_dir:
        trained = saved_model(spark, "forest", f"{models_dir}/forest")
    else:
        trained = train_model(spark, "forest", feature_table(spark, data_dir))
    weights = trained.model.featureImportances.toArray().tolist()
    rows = [(i, name, float(weights[i]) if i < len(weights) else 0.0) for i, name in enumerate(FEATURE_INPUTS)]
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return literal_table(spark, rows, schema)
