"""Time-respecting hyper-parameter search for MLlib tree regressors.

MLlib's ``CrossValidator`` and ``TrainValidationSplit`` validate on rows
that may be older than the rows they train on. Forecasting needs the
opposite, so the search here fits each trial on the years before a cut-off
and scores it on the following year. Settings are drawn by seeded random
search; trial 0 is the learner's default setting, so the search never does
worse than the defaults on the validation year.

Trials are independent Spark jobs; a small thread pool submits several at
once so a cluster is not left idle between them. Only the trial settings and
one validation error per trial reach the driver.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.metrics import MAPE
from salescast.sources.literal import literal_table

DEFAULT_SEED = 42
FOREST_TRIALS = 5
BOOSTED_TRIALS = 10
TRIAL_PARALLELISM = 6
MIN_TRAINING_TASKS = 8
ROWS_PER_TRAINING_TASK = 100_000

# Random-forest search space: depth 1..20, trees 60..180 in steps of 5,
# bins 30..50, row sampling rate 1 or 0.9; trial 0 is MLlib's default forest.
FOREST_DEFAULT = {"max_depth": 5, "num_trees": 20, "max_bins": 32, "subsampling_rate": 1.0}
# Boosted-trees search space: depth 1..29, learning rate 0.05..0.40 (log-uniform),
# rows per leaf 1..30, row sampling and feature fraction 0.1..1 (log-uniform).
BOOSTED_DEFAULT = {
    "max_depth": 5,
    "learning_rate": 0.1,
    "min_rows_per_leaf": 1,
    "subsampling_rate": 1.0,
    "feature_fraction": 1.0,
}


def _log_uniform(rng: random.Random, lo: float, hi: float) -> float:
    return math.exp(rng.uniform(math.log(lo), math.log(hi)))


def forest_settings(n: int = FOREST_TRIALS, seed: int = DEFAULT_SEED) -> list[dict]:
    """Trial 0 (defaults) followed by ``n`` seeded random settings."""
    rng = random.Random(seed)
    out = [dict(FOREST_DEFAULT)]
    for _ in range(n):
        out.append(
            {
                "max_depth": rng.randint(1, 20),
                "num_trees": rng.randrange(60, 181, 5),
                "max_bins": rng.randint(30, 50),
                "subsampling_rate": rng.choice([1.0, 0.9]),
            }
        )
    return out


def boosted_settings(n: int = BOOSTED_TRIALS, seed: int = DEFAULT_SEED) -> list[dict]:
    """Trial 0 (defaults) followed by ``n`` seeded random settings."""
    rng = random.Random(seed + 1)
    out = [dict(BOOSTED_DEFAULT)]
    for _ in range(n):
        out.append(
            {
                "max_depth": rng.randint(1, 29),
                "learning_rate": _log_uniform(rng, 0.05, 0.40),
                "min_rows_per_leaf": rng.randint(1, 30),
                "subsampling_rate": _log_uniform(rng, 0.1, 1.0),
                "feature_fraction": _log_uniform(rng, 0.1, 1.0),
            }
        )
    return out


def make_forest(setting: dict, features: str, label: str, seed: int) -> RandomForestRegressor:
    """An unfitted forest. Executors remember each row's tree nodes; else every step sends them all trees grown so far."""
    return RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        predictionCol="prediction",
        maxDepth=setting["max_depth"],
        numTrees=setting["num_trees"],
        maxBins=setting["max_bins"],
        subsamplingRate=setting["subsampling_rate"],
        cacheNodeIds=True,
        seed=seed,
    )


def make_boosted(setting: dict, features: str, label: str, seed: int) -> GBTRegressor:
    fraction = setting["feature_fraction"]
    strategy = "all" if fraction >= 1.0 else repr(round(fraction, 6))
    return GBTRegressor(
        featuresCol=features,
        labelCol=label,
        predictionCol="prediction",
        lossType="squared",
        maxDepth=setting["max_depth"],
        stepSize=setting["learning_rate"],
        minInstancesPerNode=setting["min_rows_per_leaf"],
        subsamplingRate=setting["subsampling_rate"],
        featureSubsetStrategy=strategy,
        seed=seed,
    )


def stable_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fix the row order a learner sees: hash-partition by key and sort within
    partitions. MLlib's sampling draws per row in partition order, so this makes
    seeded fits repeatable. The number of partitions follows from the number of
    rows alone, which this counts."""
    partitions = max(MIN_TRAINING_TASKS, -(-df.count() // ROWS_PER_TRAINING_TASK))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


@dataclass
class SearchResult:
    settings: list[dict]
    errors: list[float | None]
    best: int
    model: object = None
    trials: DataFrame | None = field(default=None)


def search(
    make: Callable[[dict, str, str, int], object],
    settings: list[dict],
    train: DataFrame,
    validation: DataFrame,
    features: str = "features",
    label: str = "sales",
    seed: int = DEFAULT_SEED,
    parallelism: int | None = None,
) -> SearchResult:
    """Fit every setting on ``train`` and score it on ``validation`` by MAPE.

    The best trial is the lowest validation error, ties to the lower trial
    number; a trial whose error is undefined (no scorable row) never wins
    over one with an error.
    """
    evaluator = MAPE(labelCol=label, predictionCol="prediction")

    def run(i: int) -> float | None:
        model = make(settings[i], features, label, seed).fit(train)
        return evaluator.evaluate(model.transform(validation))

    threads = parallelism or TRIAL_PARALLELISM
    with ThreadPool(max(1, min(threads, len(settings)))) as pool:
        errors = pool.map(run, range(len(settings)))
    ranked = sorted(range(len(settings)), key=lambda i: (errors[i] is None, errors[i] or 0.0, i))
    return SearchResult(settings=settings, errors=errors, best=ranked[0])


def trial_table(spark, result: SearchResult, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """The search as a small table: one row per trial, its setting, error and whether it was chosen."""
    schema = T.StructType(
        [T.StructField("trial", T.IntegerType())]
        + [T.StructField(name, dtype) for name, dtype in columns]
        + [T.StructField("validation_mape", T.DoubleType()), T.StructField("chosen", T.BooleanType())]
    )
    rows = []
    for i, (setting, err) in enumerate(zip(result.settings, result.errors)):
        values = []
        for name, dtype in columns:
            v = setting[name]
            values.append(float(v) if isinstance(dtype, T.DoubleType) else int(v))
        rows.append((i, *values, None if err is None else float(err), i == result.best))
    return literal_table(spark, rows, schema)


FOREST_TRIAL_COLUMNS = [
    ("max_depth", T.IntegerType()),
    ("num_trees", T.IntegerType()),
    ("max_bins", T.IntegerType()),
    ("subsampling_rate", T.DoubleType()),
]
BOOSTED_TRIAL_COLUMNS = [
    ("max_depth", T.IntegerType()),
    ("learning_rate", T.DoubleType()),
    ("min_rows_per_leaf", T.IntegerType()),
    ("subsampling_rate", T.DoubleType()),
    ("feature_fraction", T.DoubleType()),
]


def finite_predictions(df: DataFrame, col: str = "prediction") -> DataFrame:
    """Rows whose prediction is NaN or infinite fail loudly rather than leak into reports."""
    bad = F.isnan(col) | F.col(col).isin(float("inf"), float("-inf"))
    return df.withColumn(col, F.when(bad, F.raise_error(F.lit("non-finite prediction"))).otherwise(F.col(col)))
