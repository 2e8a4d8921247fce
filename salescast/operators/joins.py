"""Price resolution and the denormalised daily fact.

Prices arrive weekly per store and item, with repeats, conflicting second
rows, NULLs and non-positive values. A week's usable price is the smallest
positive one; resolving it is a hash aggregation with a map-side partial
step, so conflicting rows meet only once per key.

The daily fact joins current sales rows to the calendar (a broadcast of a
bounded, one-row-per-day table) and to the resolved prices on
``(store_id, item_id, wm_yr_wk)``. Both sides of the price join grow with the
data, so both are shuffled on that fine-grained key; a store that
holds a large share of rows is spread over items and weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.columns import snap_for_state, state_of_store, store_of_listing
from salescast.operators.cleaning import current_rows

PRICE_KEY = ["store_id", "item_id", "wm_yr_wk"]
#: Rows of a lookup table that may be broadcast.
BROADCAST_ROWS = 500_000


def shuffled(lookup: DataFrame) -> DataFrame:
    """A lookup table that grows with the data, marked so that joins shuffle it.

    Spark judges a table by the size of its files. Weekly prices compress to
    less than a byte a row, so millions of them would pass for a small table and be
    gathered in the driver's memory.
    """
    return lookup.hint("merge")


def broadcast_if_few(lookup: DataFrame) -> DataFrame:
    """A stored lookup table, marked for broadcast if it has few enough rows, else for a shuffle. Counts the rows."""
    return F.broadcast(lookup) if lookup.count() <= BROADCAST_ROWS else shuffled(lookup)


def weekly_price(prices: DataFrame) -> DataFrame:
    """One price per ``(store_id, item_id, wm_yr_wk)``: the smallest non-NULL
    positive ``sell_price`` of the key; keys without one are dropped."""
    usable = prices.where(F.col("sell_price") > 0)
    return shuffled(usable.groupBy(*PRICE_KEY).agg(F.min("sell_price").alias("sell_price")))


def priced_days(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily rows that carry their store, week and the states' benefit-day flags,
    with ``snap`` of the store's state and the week's price."""
    rows = rows.withColumn("snap", snap_for_state(state_of_store(F.col("store_id"))))
    return rows.join(weekly_price(prices), PRICE_KEY, "left")


def daily_fact(sales: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Current daily rows with their calendar day and weekly price.

    Columns: id, item_id, dept_id, cat_id, store_id, d, date, year, month,
    wm_yr_wk, snap (the benefit-day flag of the store's state), sales as
    delivered, sell_price (NULL when the week has no usable price).
    """
    rows = current_rows(
        sales,
        calendar,
        columns=("item_id", "dept_id", "cat_id", "sales"),
        calendar_columns=("date", "year", "month", "wm_yr_wk", "snap_NRT", "snap_CTR", "snap_STH"),
    )
    return priced_days(rows.withColumn("store_id", store_of_listing()), prices).select(
        "id",
        "item_id",
        "dept_id",
        "cat_id",
        "store_id",
        "d",
        "date",
        "year",
        "month",
        "wm_yr_wk",
        "snap",
        "sales",
        "sell_price",
    )
