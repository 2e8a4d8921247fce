"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescast.sources.tables import SNAP_STATES

MICROS_PER_DAY = 86_400_000_000


def store_of_listing(id_col: str = "id", item_col: str = "item_id") -> Column:
    """The store of a listing: the text of ``id`` after ``item_id`` and ``'_'``.

    The listing key is always written in clean form, so this recovers the
    store even where the delivered ``store_id`` is NULL, lower case or padded.
    """
    return F.expr(f"substring({id_col}, length({item_col}) + 2)")


def state_of_store(store: Column) -> Column:
    """The state of a store: its text before the first ``'_'``."""
    return F.substring_index(store, "_", 1)


def clamped_units(sales: Column | str = "sales") -> Column:
    """Units sold with NULL and negative figures counted as 0 (type kept)."""
    s = F.col(sales) if isinstance(sales, str) else sales
    return F.when(s.isNull() | (s < 0), F.lit(0).cast("int")).otherwise(s)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def snap_for_state(state: Column, prefix: str = "snap_") -> Column:
    """The calendar's food-benefit flag of the given state (NULL for an unknown state)."""
    expr = None
    for s in SNAP_STATES:
        branch = F.col(f"{prefix}{s}")
        expr = F.when(state == s, branch) if expr is None else expr.when(state == s, branch)
    return expr


def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is NULL or 0."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))
