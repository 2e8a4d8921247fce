"""Declared schemas and readers for the retail input tables.

Every table is read with a declared schema, so no job pays for schema
inference and a file whose columns drift fails loudly instead of silently
changing types. Readers take the folder that holds the tables; nothing in
the library names a particular data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salescast.sources.csv import CSV_OPTIONS, read_csv
from salescast.sources.storage import path_exists

DAILY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("dept_id", T.StringType()),
        T.StructField("cat_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("state_id", T.StringType()),
        T.StructField("d", T.StringType()),
        T.StructField("sales", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("wm_yr_wk", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("wday", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("d", T.StringType()),
        T.StructField("event_name_1", T.StringType()),
        T.StructField("event_type_1", T.StringType()),
        T.StructField("event_name_2", T.StringType()),
        T.StructField("event_type_2", T.StringType()),
        T.StructField("snap_NRT", T.IntegerType()),
        T.StructField("snap_CTR", T.IntegerType()),
        T.StructField("snap_STH", T.IntegerType()),
    ]
)

SELL_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("wm_yr_wk", T.IntegerType()),
        T.StructField("sell_price", T.DoubleType()),
    ]
)

WIDE_ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]

# States whose food-benefit day flags the calendar carries, one snap_<state> column each.
SNAP_STATES = ["NRT", "CTR", "STH"]


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table inside a data folder (``<dir>/<name>.<fmt>``)."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


# Tables with free text, which may hold line breaks.
MULTI_LINE_TABLES = ("daily_sales",)


def stored_format(spark: SparkSession, data_dir: str, name: str) -> str:
    """``csv`` if the folder holds the table only as ``<name>.csv``, else ``parquet``."""
    as_csv = not path_exists(spark, table_path(data_dir, name)) and path_exists(spark, table_path(data_dir, name, "csv"))
    return "csv" if as_csv else "parquet"


def stored_paths(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Where the folder holds these tables."""
    return [table_path(data_dir, name, stored_format(spark, data_dir, name)) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
               fmt: str | None = None) -> DataFrame:
    """Read one input table with its declared schema, from parquet or headed CSV, whichever is there.

    CSV is read with the same declared schema, so no inference pass runs and
    a column that fails to parse fails the read instead of turning to NULL.
    """
    fmt = fmt or stored_format(spark, data_dir, name)
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema, multi_line=name in MULTI_LINE_TABLES)
    raise ValueError(f"unsupported table format {fmt!r}")


def read_daily_sales(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    """Raw daily sales feed, one row per delivered record."""
    return read_table(spark, data_dir, "daily_sales", DAILY_SALES_SCHEMA, fmt)


def read_calendar(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    """Day calendar: one row per day with week, month, year, events and benefit-day flags."""
    return read_table(spark, data_dir, "calendar", CALENDAR_SCHEMA, fmt)


def read_sell_prices(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    """Weekly shelf prices per store and item, as delivered (repeats and conflicts included)."""
    return read_table(spark, data_dir, "sell_prices", SELL_PRICES_SCHEMA, fmt)


def read_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest weeks of sales delivered one column per day.

    The day columns are not fixed: each delivery covers its own window, so the
    schema is taken from the file's footer (a metadata read, not an inference
    pass over the data) and then checked: identifier columns must be strings and
    every other column must be a ``d_<n>`` integer column. From CSV, the header
    names the columns.
    """
    if stored_format(spark, data_dir, "sales_wide") == "csv":
        path = table_path(data_dir, "sales_wide", "csv")
        names = spark.read.options(**CSV_OPTIONS).csv(path).columns
        kinds = [T.StringType() if c in WIDE_ID_COLUMNS else T.IntegerType() for c in names]
        df = read_csv(spark, path, T.StructType([T.StructField(c, k) for c, k in zip(names, kinds)]), multi_line=False)
    else:
        df = spark.read.parquet(table_path(data_dir, "sales_wide"))
    for field in df.schema.fields:
        if field.name in WIDE_ID_COLUMNS:
            if not isinstance(field.dataType, T.StringType):
                raise ValueError(f"sales_wide.{field.name} must be a string column")
        elif not (field.name.startswith("d_") and field.name[2:].isdigit()):
            raise ValueError(f"unexpected sales_wide column {field.name!r}")
        elif not isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            raise ValueError(f"sales_wide.{field.name} must be an integer column")
    missing = [c for c in WIDE_ID_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"sales_wide lacks columns {missing}")
    return df


def day_columns_of(df: DataFrame) -> list[str]:
    """The ``d_<n>`` columns of a wide frame, in day order."""
    days = [c for c in df.columns if c.startswith("d_") and c[2:].isdigit()]
    return sorted(days, key=lambda c: int(c[2:]))
