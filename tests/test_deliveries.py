"""Later deliveries, CSV folders and small cases with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.testing import assertDataFrameEqual

from salescast.plans import exploration, features, quality
from salescast.plans.demand import price_elasticity
from salescast.sources.csv import write_csv
from salescast.sources.tables import CALENDAR_SCHEMA, DAILY_SALES_SCHEMA, SELL_PRICES_SCHEMA

START = dt.date(2020, 1, 4)  # a Saturday
ITEM, LISTING = "A_1_0000001", "A_1_0000001_NRT_1"


def _feed(spark, folder, sales, prices=(), days=70):
    """Write made-up tables: `sales` lists (day number, units, load hour), `prices` lists (week number, price)."""
    dates = [START + dt.timedelta(days=i) for i in range(days)]
    calendar = [(d, 202001 + i // 7, "x", i % 7 + 1, d.month, d.year, f"d_{i + 1}", None, None, None, None, 1, 0, 0) for i, d in enumerate(dates)]
    rows = [(i, LISTING, ITEM, "A_1", "A", "NRT_1", "NRT", f"d_{n}", units, dt.datetime(2020, 4, 1, hour), None)
            for i, (n, units, hour) in enumerate(sales)]
    spark.createDataFrame(calendar, CALENDAR_SCHEMA).write.parquet(f"{folder}/calendar.parquet")
    spark.createDataFrame(rows, DAILY_SALES_SCHEMA).write.parquet(f"{folder}/daily_sales.parquet")
    spark.createDataFrame([("NRT_1", ITEM, 202000 + week, price) for week, price in prices], SELL_PRICES_SCHEMA).write.parquet(f"{folder}/sell_prices.parquet")


def _wide(spark, folder, **units):
    """Write a made-up wide delivery with one listing."""
    row = [(LISTING, ITEM, "A_1", "A", "NRT_1", "NRT", *units.values())]
    schema = ", ".join(f"{c} string" for c in ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")) + "".join(f", {d} int" for d in units)
    spark.createDataFrame(row, schema).write.parquet(f"{folder}/sales_wide.parquet")


def test_small_answers(spark, tmp_path):
    folder = str(tmp_path)
    _feed(spark, folder, [(1, 4, 1), (1, 6, 2), (2, -1, 1), (8, 3, 1)], [(1, 2.0), (1, 1.5)])
    page = [(r.position, r.date, r.sales, r.sell_price) for r in exploration.preview(spark, folder).orderBy("position").collect()]
    assert page == [(1, START, 6, 1.5), (2, START + dt.timedelta(days=1), -1, 1.5), (3, START + dt.timedelta(days=7), 3, None)]
    filled = {r.d: (r.sell_price, r.imputed) for r in exploration.impute_store_mean(spark, folder).collect()}
    assert filled == {"d_1": (1.5, False), "d_2": (1.5, False), "d_8": (1.5, True)}
    log = quality.sales_corrections_log(spark, folder).collect()
    assert [(r.d, r.versions, r.first_sales, r.current_sales, r.changed) for r in log] == [("d_1", 2, 4, 6, True)]
    labels = features.split_label(spark, folder).collect()
    assert [(r.store_id, r.dept_id, r.year, r.month, r.split, r.split3) for r in labels] == [("NRT_1", "A_1", 2020, 1, "test", "test")]


def test_constant_price_has_no_elasticity(spark, tmp_path):
    _feed(spark, str(tmp_path), [(7 * w + 1, 3 + w % 3, 1) for w in range(7)], [(w + 1, 1.01) for w in range(7)])
    assert [r.elasticity for r in price_elasticity(spark, str(tmp_path)).collect()] == [None]


@pytest.mark.parametrize("job", [features.monthly_features])
def test_jobs_read_csv_folders(spark, sf_small, tmp_path, job):
    for name in ("daily_sales", "calendar", "sell_prices", "sales_wide"):
        write_csv(spark.read.parquet(f"{sf_small}/{name}.parquet"), f"{tmp_path}/{name}.csv")
    assertDataFrameEqual(job(spark, str(tmp_path)), job(spark, sf_small), checkRowOrder=False)
