"""Stock levels: simple sellers by hand, coverage of new sales, and no look at the sales they are checked on."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from salescast.plans.stock import LEARNT, USUAL, promotion_weeks, stock_levels, weekly_stock_levels
from salescast.sources.tables import day_columns_of


def test_steady_sellers_by_hand(spark):
    weeks = LEARNT + USUAL
    rows = [(f"i{n}_S", f"i{n}", "S", 1, 1000, [n] * weeks, []) for n in (0, 3, 14, 70)]
    rows += [("gone_S", "gone", "S", 1, 500, [0] * weeks, None), ("new_S", "new", "S", None, None, [0] * weeks, None)]
    listings = spark.createDataFrame(rows, "id string, item_id string, store_id string, first_day int, last_day int, units array<bigint>, promotions array<int>")
    levels = {r.id: r.level for r in stock_levels(listings, 1001).collect()}
    assert levels == {"i0_S": 0, "i3_S": 3, "i14_S": 14, "i70_S": 70, "gone_S": 0, "new_S": 0}


def test_nineteen_of_twenty_weeks_are_covered(spark):
    """Sales of 10 units a week, but 20 in one week of thirteen: more than 5 % of weeks, so the level must cover them."""
    units = [20 if w % 13 == 5 else 10 for w in range(LEARNT + USUAL)]
    row = [("a_S", "a", "S", 1, 1000, units, [])]
    listings = spark.createDataFrame(row, "id string, item_id string, store_id string, first_day int, last_day int, units array<bigint>, promotions array<int>")
    assert stock_levels(listings, 1001).first().level >= 20 > stock_levels(listings, 1001, certainty=0.5).first().level


def test_promotion_weeks(spark):
    days = spark.createDataFrame([(f"d_{n}", n, 100 + n // 7) for n in range(700, 735)], "d string, day int, wm_yr_wk int")
    prices = [("S", "a", week, 5.0 if week == 204 else 10.0) for week in range(200, 205)] + [("S", "b", 203, None), ("S", "c", 204, 3.0)]
    found = {r.item_id: r.promotions for r in promotion_weeks(spark.createDataFrame(prices, "store_id string, item_id string, wm_yr_wk int, sell_price double"), days, 728).collect()}
    assert found == {"a": [0], "c": []}


def test_new_sales_change_no_level(spark, sf_mid, tmp_path):
    found = {r.id: r for r in weekly_stock_levels(spark, sf_mid).collect()}
    assert sum(r.covered for r in found.values()) >= 0.9 * len(found) and all(r.covered == (r.sold <= r.level) for r in found.values())
    for name in ("daily_sales", "calendar", "sell_prices"):
        shutil.copy(os.path.join(sf_mid, f"{name}.parquet"), tmp_path)
    wide = spark.read.parquet(f"{sf_mid}/sales_wide.parquet")
    wide.withColumns({d: F.lit(9).cast("int") for d in day_columns_of(wide)}).write.parquet(str(tmp_path / "sales_wide.parquet"))
    again = {r.id: r for r in weekly_stock_levels(spark, str(tmp_path)).collect()}
    assert {i: r.level for i, r in again.items()} == {i: r.level for i, r in found.items()} and {r.sold for r in again.values()} == {63}
