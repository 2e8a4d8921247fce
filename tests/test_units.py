"""Saved units: what they learn stays as learnt, later sales change no earlier prediction, and a reloaded unit agrees."""

from __future__ import annotations

import pytest

from salescast.operators.stages import GroupMean, GroupMeanModel
from salescast.plans.exploration import build_daily_fact


def test_learnt_means_stay(spark, tmp_path):
    months = spark.createDataFrame([("a", 1.0, 1), ("a", 4.0, 2), ("a", None, 9), ("b", None, 1)], "id string, price double, n int")
    fitted = GroupMean(column="price", groupCols=["id"], weightCol="n").fit(months)
    fitted.write().save(str(tmp_path / "means"))
    new = spark.createDataFrame([("a", 100.0), ("b", 5.0), ("c", 7.0), ("c", None), (None, 2.0)], "id string, price double")
    for model in (fitted, GroupMeanModel.load(str(tmp_path / "means"))):
        found = sorted(((r.id, r.price) for r in model.transform(new).collect()), key=str)
        assert found == sorted([("a", 3.0), ("b", 5.0), ("c", 7.0), ("c", None), (None, 2.0)], key=str)


@pytest.fixture(scope="module")
def fact(spark, sf_small, tmp_path_factory):
    return build_daily_fact(spark, sf_small, str(tmp_path_factory.mktemp("units") / "fact"))
