"""A saved model watched and explained: drift by hand, errors recomputed, Shapley values by all orders, and no new fit."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pytest

from salescast.operators.contributions import contributions
from salescast.plans import monitoring
from salescast.plans.exploration import build_daily_fact_frame
from salescast.plans.features import fit_feature_model
from salescast.plans.modeling import train_model


def test_drift_by_hand(spark):
    rows = [(2013, 1, 1.0, 5.0), (2014, 1, 2.0, 5.0), (2014, 1, 3.0, None), (2014, 1, 4.0, 5.0), (2014, 2, 1.0, 1.0)]
    rows += [(2015, 1, 3.0, 5.0), (2015, 1, 4.0, 5.0), (2015, 2, 9.0, None), (2015, 3, 1.0, 1.0), (2016, 1, 1.0000000001, 6.0)]
    found = monitoring.drift(spark.createDataFrame(rows, "year int, month int, a double, b double"), ["a", "b"]).collect()
    assert {(r.year, r.month): (r.drift_a, r.drift_b) for r in found} == {
        (2015, 1): (0.5, 0.0), (2015, 2): (1.0, None), (2015, 3): (None, None), (2016, 1): (0.75, 1.0)
    }


def test_contributions_equal_all_orders():
    """Two small trees; the second splits twice on one input, once by categories, and never on the last one."""
    first = {0: (0, 10, 1, 2, 0, [1.5], -1), 1: (2.0, 4, -1, -1, -1, [], -1), 2: (0, 6, 3, 4, 1, [0.0], -1), 3: (5.0, 1, -1, -1, -1, [], -1), 4: (-1.0, 5, -1, -1, -1, [], -1)}
    second = {0: (0, 8, 1, 2, 2, [0.0, 2.0], 3), 1: (0, 3, 3, 4, 0, [3.0], -1), 2: (7.0, 5, -1, -1, -1, [], -1), 3: (0, 2, 5, 6, 0, [1.0], -1),
              4: (4.0, 1, -1, -1, -1, [], -1), 5: (1.0, 1, -1, -1, -1, [], -1), 6: (9.0, 1, -1, -1, -1, [], -1)}

    def value(nodes, node, row, known):
        prediction, rows, left, right, i, split, categories = nodes[node]
        if left < 0:
            return prediction
        if i in known:
            return value(nodes, left if (row[i] <= split[0] if categories < 0 else row[i] in split) else right, row, known)
        return sum(nodes[c][1] / rows * value(nodes, c, row, known) for c in (left, right))

    x = np.array([[a, b, c, 1.0] for a in (0.5, 1.2, 2.0, 4.0) for b in (-1.0, 1.0) for c in (0.0, 1.0, 2.0)])
    base, found = contributions(x, [first, second])
    total = lambda row, known: sum(value(t, 0, row, known) for t in (first, second))
    assert base == pytest.approx(total(x[0], ()))
    for row, by in zip(x, found):
        wanted = np.zeros(4)
        for order in permutations(range(4)):
            for n, i in enumerate(order):
                wanted[i] += (total(row, order[: n + 1]) - total(row, order[:n])) / 24
        assert by == pytest.approx(wanted) and by[3] == 0


def test_saved_forest_is_followed(spark, sf_small, tmp_path, monkeypatch):
    stages, table = fit_feature_model(build_daily_fact_frame(spark, sf_small))
    stages.write().save(str(tmp_path / "feature_model"))
    trained = train_model(spark, "forest", table, run_dir=str(tmp_path / "forest"), n_trials=0)

    def no_training(*args, **kwargs):
        raise AssertionError("a model was fitted again")

    monkeypatch.setattr(monitoring, "train_model", no_training)
    monkeypatch.setattr(monitoring, "fit_feature_model", no_training)
    found = monitoring.monitor_saved_model(spark, sf_small, models_dir=str(tmp_path)).toPandas().set_index(["year", "month"])
    scored = trained.scored.toPandas()
    assert found.index.min() == (2015, 1) and found.index.max() == (2017, 4) and not found.index.has_duplicates
    for month, row in found.iterrows():
        own = scored[(scored.year == month[0]) & (scored.month == month[1])]
        errors = [abs(math.exp(r.sales) - math.exp(r.prediction)) / math.exp(r.sales) for r in own.itertuples() if r.sales != 0]
        assert row.series == len(own) and row.model_mape == pytest.approx(sum(errors) / len(errors))
        assert all(0 <= row[f"drift_{c}"] <= 1 for c in monitoring.WATCHED)

    why = monitoring.explain_forest_predictions(spark, sf_small, models_dir=str(tmp_path)).toPandas()
    assert len(why) == len(scored) and why.base.nunique() == 1
    assert np.allclose(why.base + why.filter(like="by_").sum(axis=1), why.prediction)
    both = why.merge(scored, on=["store_id", "dept_id", "year", "month"])
    assert len(both) == len(scored) and np.allclose(both.prediction_x, both.prediction_y)
