"""Model invariants: tuning picks its best trial, refit models predict sanely, reload, repeat, and learn."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from salescast.operators.tuning import boosted_settings, forest_settings
from salescast.plans.features import FEATURE_INPUTS, LABEL, MONTH_KEY, TEST_FROM, feature_table
from salescast.plans.modeling import compare_models, last_month_scored, train_model


@pytest.fixture(scope="module")
def features(spark, sf_small):
    return feature_table(spark, sf_small)


@pytest.fixture(scope="module")
def forest(spark, features):
    return train_model(spark, "forest", features)


def _check_trials(trials, n):
    rows = sorted(trials.collect(), key=lambda r: r.trial)
    assert [r.trial for r in rows] == list(range(n))
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = min(r.validation_mape for r in rows if r.validation_mape is not None)
    assert chosen[0].validation_mape == best
    assert chosen[0].trial == min(r.trial for r in rows if r.validation_mape == best)
    return rows


def test_search_spaces():
    forest = forest_settings()
    assert forest[0] == {"max_depth": 5, "num_trees": 20, "max_bins": 32, "subsampling_rate": 1.0}
    for s in forest[1:]:
        assert 1 <= s["max_depth"] <= 20 and 60 <= s["num_trees"] <= 180 and s["num_trees"] % 5 == 0
        assert 30 <= s["max_bins"] <= 50 and s["subsampling_rate"] in (1.0, 0.9)
    boosted = boosted_settings()
    assert len(boosted) == 11 and boosted[0]["learning_rate"] == 0.1
    for s in boosted[1:]:
        assert 1 <= s["max_depth"] <= 29 and 0.05 <= s["learning_rate"] <= 0.40
        assert 1 <= s["min_rows_per_leaf"] <= 30
        assert 0.1 <= s["subsampling_rate"] <= 1 and 0.1 <= s["feature_fraction"] <= 1
    assert forest_settings(seed=7) == forest_settings(seed=7)


def test_forest_trials_and_scores(spark, features, forest):
    rows = _check_trials(forest.trials, 6)
    assert rows[0].max_depth == 5 and rows[0].num_trees == 20
    test_rows = features.where(F.col("year") >= TEST_FROM).count()
    scored = forest.scored.collect()
    assert len(scored) == test_rows
    refit = features.where(F.col("year") < TEST_FROM).agg(F.min(LABEL), F.max(LABEL)).first()
    for r in scored:
        assert math.isfinite(r.prediction)
        assert refit[0] - 1e-9 <= r.prediction <= refit[1] + 1e-9


def test_saved_forest_predicts_the_same(spark, features, forest):
    reloaded = RandomForestRegressionModel.load(forest.model_path)
    test = features.where(F.col("year") >= TEST_FROM)
    a = {tuple(r[k] for k in MONTH_KEY): r.prediction for r in forest.model.transform(test).collect()}
    b = {tuple(r[k] for k in MONTH_KEY): r.prediction for r in reloaded.transform(test).collect()}
    assert a == b


def test_same_seed_same_forest(spark, features, forest):
    again = train_model(spark, "forest", features)

    def key(r):
        return tuple(r[k] for k in MONTH_KEY)

    assert {key(r): r.prediction for r in again.scored.collect()} == {
        key(r): r.prediction for r in forest.scored.collect()}


def test_boosted_trials_and_scores(spark, features):
    boosted = train_model(spark, "boosted", features)
    _check_trials(boosted.trials, 11)
    assert all(math.isfinite(r.prediction) for r in boosted.scored.collect())


def test_comparison_marks_one_best(spark, features, forest):
    table = compare_models({"forest": forest.scored, "last_month": last_month_scored(features)}).collect()
    assert sorted(r.model for r in table) == ["forest", "last_month"]
    assert sum(r.best for r in table) == 1
    best = [r for r in table if r.best][0]
    assert best.mape_units == min(r.mape_units for r in table)


def test_planted_signal_is_learnt(spark):
    # Made-up monthly series: a per-series level, a 12-month season and seeded noise, in log units.
    rng = random.Random(3)
    rows = []
    for s in range(12):
        level = 4.0 + 0.25 * s
        history = []
        for m in range(72):
            year, month = 2010 + m // 12, m % 12 + 1
            y = level + 0.6 * math.sin(2 * math.pi * month / 12) + rng.gauss(0, 0.03)
            lags = [history[-k] if len(history) >= k else 0.0 for k in (1, 2, 3)]
            history.append(y)
            rows.append((f"S_{s}", "D", year + 3, month, 0.0, 0, y, *lags, float(s % 3), float(year % 5)))
    schema = ("store_id string, dept_id string, year int, month int, sell_price double, snap bigint, sales double, "
              "lag_1 double, lag_2 double, lag_3 double, store_id_index double, year_index double")
    table = VectorAssembler(inputCols=FEATURE_INPUTS, outputCol="features").transform(
        spark.createDataFrame(rows, schema))
    mean = table.where(F.col("year") < TEST_FROM).agg(F.avg(LABEL)).first()[0]
    baseline = table.where(F.col("year") >= TEST_FROM).select(*MONTH_KEY, LABEL, F.lit(mean).alias("prediction"))
    for kind in ("forest", "boosted"):
        model = train_model(spark, kind, table)
        scores = {r.model: r.mape_log for r in compare_models({kind: model.scored, "mean": baseline}).collect()}
        assert scores[kind] < scores["mean"], (kind, scores)
