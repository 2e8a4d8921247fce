"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import os

import pytest

from oracle import duckdb_result
from salescast.plans import rollups
from salescast.plans.common import CURRENT_ROWS_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_items_within_error(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.store_id, r.year, r.month): r.items_approx
           for r in rollups.approx_distinct_items(spark, data_dir).collect()}
    exact = duckdb_result(rollups.APPROX_DISTINCT_ITEMS_SQL, data_dir)
    want = {(r.store_id, r.year, r.month): r.items_approx for r in exact.itertuples()}
    assert got.keys() == want.keys()
    within5 = 0
    for key, true in want.items():
        est = got[key]
        if true == 0:
            assert est == 0
            within5 += 1
            continue
        err = abs(est - true) / true
        assert err <= 0.15, (key, est, true)
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_rank_condition(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.dept_id: r for r in rollups.approx_sales_quantiles(spark, data_dir).collect()}
    units = duckdb_result(f"WITH {CURRENT_ROWS_SQL} SELECT dept_id, units FROM cur", data_dir)
    for dept, group in units.groupby("dept_id"):
        values = sorted(int(v) for v in group["units"])
        n = len(values)
        row = got[dept]
        assert row.n == n
        for q, est in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            at_most = sum(v <= est for v in values)
            below = sum(v < est for v in values)
            assert est in values
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n, (dept, q, est)
