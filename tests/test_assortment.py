"""Recommended listings: every pair, rankings over many tasks, estimates that ignore their own pair and beat the item's mean."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import duckdb_result
from salescast.plans.assortment import assortment_recommendations, expected_units, ranked
from salescast.plans.common import CURRENT_ROWS_SQL

LISTED = "store_id string, item_id string, dept_id string, units_per_day double"


def test_own_sales_have_no_influence(spark):
    rng = random.Random(4)
    rows = [(f"S{s}", f"i{i}", f"D{i % 2}", (s + 1) * (i % 5 + 1) * rng.uniform(0.8, 1.2)) for s in range(5) for i in range(12) if rng.random() < 0.7]
    rows += [("S0", "only", "D0", 3.0), ("S1", "alone", "D9", 8.0)]
    pairs = spark.createDataFrame([(s, i) for s in {r[0] for r in rows} for i in {r[1] for r in rows}], "store_id string, item_id string")

    def found(listed):
        return {(r.store_id, r.item_id): r for r in expected_units(pairs, spark.createDataFrame(listed, LISTED)).collect()}

    before = found(rows)
    assert len(before) == pairs.count() and all(np.isfinite(r.expected_units) and r.expected_units >= 0 for r in before.values())
    for at in (0, 7, len(rows) - 2, len(rows) - 1):
        after = found([(*r[:3], 500.0) if n == at else r for n, r in enumerate(rows)])
        pair = rows[at][:2]
        assert after[pair].expected_units == pytest.approx(before[pair].expected_units, abs=1e-9)
        assert any(abs(after[k].expected_units - before[k].expected_units) > 1e-3 for k in before if k != pair)
    # What a strong store would sell of an item is more than what a weak one would.
    new = [i for i in {r[1] for r in rows} if before["S0", i].units_per_day is None and before["S4", i].units_per_day is None and i not in ("only", "alone")]
    assert all(before["S4", i].expected_units > before["S0", i].expected_units for i in new)


def test_ranks_over_many_ranges(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 < 8, "hot").otherwise("cold").alias("g"), (F.col("id") * 7919 % 400).alias("v"), "id")
    found = ranked(rows, "g", [F.desc("v"), F.asc("id")]).toPandas().sort_values(["g", "v", "id"], ascending=[True, False, True])
    assert len(found) == 5000 and (found["rank"] == found.groupby("g").cumcount() + 1).all()


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_recommendations_of_the_chain(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = assortment_recommendations(spark, data_dir).toPandas()
    known = duckdb_result(f"""WITH {CURRENT_ROWS_SQL} SELECT store AS store_id, item_id, avg(units) AS u,
        max(max(date)) OVER (PARTITION BY item_id) = (SELECT max(date) FROM cur) AS sold FROM cur GROUP BY 1, 2""", data_dir)
    wanted = {(s, i) for s in set(known.store_id) for i in set(known[known.sold].item_id)}
    assert set(zip(found.store_id, found.item_id)) == wanted and len(found) == len(wanted)
    both = found.merge(known, on=["store_id", "item_id"], how="left")
    assert (both.listed == both.u.notna()).all() and np.allclose(both.units_per_day, both.u, equal_nan=True)
    assert (found["rank"].isna() == found.listed).all()
    units = found[found.listed].groupby("item_id").units_per_day
    others = (units.transform("sum") - found.units_per_day) / (units.transform("count") - 1)
    tested = found[found.listed & np.isfinite(others)]
    miss = lambda forecast: np.abs(np.log1p(tested.units_per_day) - np.log1p(forecast)).mean()
    assert miss(tested.expected_units) < miss(others[tested.index])
