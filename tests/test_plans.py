"""Plan shape: broadcasts only where bounded, filters and columns reach the scan, no Python in the hot path."""

from __future__ import annotations

import pytest
from salescast.plans import demand, exploration, monthly, quality, rollups


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    rollups.weekly_rollup, rollups.hierarchy_rollup, rollups.monthly_revenue, rollups.top_items_by_revenue,
    demand.rolling_28d_sales, demand.longest_zero_run, demand.price_elasticity, quality.data_quality_report,
    monthly.fill_missing_months, exploration.store_summary,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf_small, query):
    plan = physical(query(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_calendar_is_broadcast_and_scan_is_pruned(spark, sf_small):
    plan = physical(rollups.weekly_rollup(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    scans = [line for line in plan.splitlines() if "daily_sales" in line and "FileScan" in line]
    assert scans and all("note" not in line for line in scans)


def test_store_filter_reaches_parquet(spark, sf_small):
    plan = physical(exploration.store_daily_rows(spark, sf_small))
    assert "StringEndsWith(id,_STH_2)" in plan


def test_top_k_is_limited_before_the_exchange(spark, sf_small):
    plan = physical(rollups.top_items_by_revenue(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_hierarchy_levels_share_one_scan(spark, sf_small):
    plan = physical(rollups.hierarchy_rollup(spark, sf_small))
    assert "Expand" in plan
    assert sum("FileScan parquet" in line and "daily_sales" in line for line in plan.splitlines()) == 1


def test_deduplication_limits_each_task_before_the_shuffle(spark, sf_small):
    plan = physical(exploration.store_row_counts(spark, sf_small))
    assert plan.count("WindowGroupLimit") >= 2
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("query", [
    exploration.build_daily_fact_frame, exploration.store_summary, rollups.top_items_by_revenue, rollups.monthly_revenue,
], ids=lambda q: q.__name__)
def test_weekly_prices_are_never_gathered_for_a_broadcast(spark, sf_small, query):
    joins = [line for line in physical(query(spark, sf_small)).splitlines() if "Join" in line and "item_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
