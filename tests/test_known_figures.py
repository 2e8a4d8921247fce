"""Forecasts from figures as known: inputs equal SQL, and what is loaded later changes nothing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from oracle import assert_same
from salescast.functions.columns import utc_date
from salescast.plans.known import KNOWN_LAGS_SQL, train_on_known_figures


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_lags_as_known(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    rows = train_on_known_figures(spark, data_dir, run_dir=str(tmp_path / "run"))
    assert_same(rows.drop("forecast"), KNOWN_LAGS_SQL, data_dir)
    assert rows.where("(year >= 2015) != (forecast IS NOT NULL AND forecast >= 0 AND forecast < 1e9)").count() == 0
    assert RandomForestRegressionModel.load(str(tmp_path / "run" / "model")).getNumTrees == 20


def test_later_records_change_no_forecast(spark, sf_small, tmp_path):
    """Corrections made up for the test, loaded in the middle of March 2016, count from April on."""
    changed = tmp_path / "changed"
    changed.mkdir()
    shutil.copy(os.path.join(sf_small, "calendar.parquet"), changed)
    sales = spark.read.parquet(f"{sf_small}/daily_sales.parquet")
    late = sales.where(utc_date("loaded_at") < "2016-03-01").withColumns(
        {"loaded_at": F.lit("2016-03-15 12:00:00").cast("timestamp"), "record_id": F.col("record_id") + 10**12, "sales": F.lit(7).cast("int")}
    )
    sales.unionByName(late).write.parquet(str(changed / "daily_sales.parquet"))
    key = lambda r: (r.store_id, r.dept_id, r.year, r.month)
    before = {key(r): r for r in train_on_known_figures(spark, sf_small).collect()}
    after = {key(r): r for r in train_on_known_figures(spark, str(changed)).collect()}
    assert before.keys() == after.keys()
    inputs = lambda r: (r.lag_1, r.lag_2, r.lag_3, r.forecast)
    early = [k for k in before if k[2:] <= (2016, 3)]
    assert early and all(inputs(before[k]) == inputs(after[k]) for k in early)
    assert any(inputs(before[k]) != inputs(after[k]) for k in before if k[2:] == (2016, 4))


def test_the_feed_is_read_once(spark, sf_small, tables_read):
    assert train_on_known_figures(spark, sf_small).count()
    assert tables_read.count("daily_sales") == 1
