"""The recursive forecasting loop, gap filling and month arithmetic, against brute force."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from salescast.operators.series import calendar_lags, fill_months, last_complete_month
from salescast.plans.monthly import fill_missing_months


def test_last_complete_month():
    assert last_complete_month(dt.date(2017, 5, 21)) == (2017, 4)
    assert last_complete_month(dt.date(2017, 4, 30)) == (2017, 4)
    assert last_complete_month(dt.date(2016, 1, 3)) == (2015, 12)
    assert last_complete_month(dt.date(2016, 2, 29)) == (2016, 2)
    assert last_complete_month(None) is None


def test_fill_months_marks_gaps_and_drops_partial(spark):
    rows = [("S_1", "D", 2016, 11, 5), ("S_1", "D", 2017, 2, 7), ("S_1", "D", 2017, 5, 9), ("S_2", "D", 2017, 5, 1)]
    monthly = spark.createDataFrame(rows, "store_id string, dept_id string, year int, month int, units bigint")
    out = fill_months(monthly, (2017, 4)).orderBy("store_id", "year", "month").collect()
    got = [(r.store_id, r.year, r.month, r.units, r.filled) for r in out]
    assert got == [
        ("S_1", 2016, 11, 5, False),
        ("S_1", 2016, 12, 0, True), ("S_1", 2017, 1, 0, True), ("S_1", 2017, 2, 7, False),
        ("S_1", 2017, 3, 0, True), ("S_1", 2017, 4, 0, True),
    ]


def test_calendar_lags_use_months_not_rows(spark):
    df = spark.createDataFrame([("S", "D", 2014, 1, 10), ("S", "D", 2014, 2, 20), ("S", "D", 2014, 4, 40)],
                               "store_id string, dept_id string, year int, month int, units bigint")
    out = {r.month: r.lag_1 for r in calendar_lags(df, "units", [1]).collect()}
    assert out == {1: None, 2: 10, 4: None}


def _state(spark, series):
    rows = [(k, 100, float(v[-1]), float(v[-2]), float(v[-3])) for k, v in series.items()]
    return spark.createDataFrame(rows, "key string, m int, lag_1 double, lag_2 double, lag_3 double")
