"""The monthly feature table the forecasting models train on.

Stages, in order: NULL and negative sales become 0; daily rows roll up to
listing and month; every price becomes its listing's mean price; the rows roll
up to store x department x month (sum of sales, mean price over all days, sum of
the benefit-day flag); sales and
price become natural logs; three row lags of log sales per series; store and
year are coded by frequency; every NULL or NaN number becomes 0; and the
eight inputs are assembled into a vector.

The row-level stages and the rollup run first and their small monthly
result is checkpointed, so fitting the indexers and transforming do not both
recompute the daily deduplication and price join. Mean prices come from the
listings' monthly sums: daily rows are never shuffled for them. The fitted stages are
saved as one ``PipelineModel`` that reloads and reproduces the table from
the daily fact.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.stages import (
    AggregateData,
    ClampNegative,
    GroupMeanReplace,
    Lags,
    LogTransform,
    SplitLabel,
    ZeroFill,
)
from salescast.plans.common import CURRENT_ROWS_SQL, WEEKLY_PRICE_SQL, current_daily
from salescast.plans.exploration import build_daily_fact_frame
from salescast.sources.storage import checkpointed, fresh_dir

SERIES = ["store_id", "dept_id"]
MONTH_KEY = ["store_id", "dept_id", "year", "month"]
# The eight model inputs, in vector order.
FEATURE_INPUTS = ["month", "sell_price", "snap", "lag_1", "lag_2", "lag_3", "store_id_index", "year_index"]
LABEL = "sales"
TEST_FROM = 2015
VALIDATION_FROM = 2014


# How many daily rows are behind each listing and month, and how many of them have a price.
DAY_COUNTS_SQL = "SELECT *, 1 AS days, CAST(sell_price IS NOT NULL AS INT) AS priced_days FROM __THIS__"


def rollup_stages(mean_price=GroupMeanReplace) -> list:
    """Row-level cleaning and the monthly rollup. ``mean_price`` is the stage that gives each listing its mean price."""
    sums = {"sales": "sum", "sell_price": "avg", "snap": "sum"}
    return [
        ClampNegative(column="sales"),
        SQLTransformer(statement=DAY_COUNTS_SQL),
        AggregateData.of(["id", *MONTH_KEY], sums | {"days": "sum", "priced_days": "sum"}),
        mean_price(column="sell_price", groupCols=["id"], weightCol="priced_days"),
        AggregateData.of(MONTH_KEY, sums, weightCol="days"),
    ]


def feature_stages() -> list:
    """Stages applied to the monthly rollup."""
    return [
        LogTransform(inputCols=["sales", "sell_price"]),
        Lags(lags=[1, 2, 3], target="sales", partitionCols=SERIES, orderCols=["year", "month"]),
        StringIndexer(
            inputCols=["store_id", "year"],
            outputCols=["store_id_index", "year_index"],
            stringOrderType="frequencyDesc",
            handleInvalid="keep",
        ),
        ZeroFill(),
        VectorAssembler(inputCols=FEATURE_INPUTS, outputCol="features"),
    ]


def fit_feature_model(fact: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature stages on a daily fact; returns the model and the feature table, computed once."""
    rollup = PipelineModel(rollup_stages())
    monthly = checkpointed(rollup.transform(fact))
    fitted = Pipeline(stages=feature_stages()).fit(monthly)
    model = PipelineModel([*rollup.stages, *fitted.stages])
    table = checkpointed(fitted.transform(monthly))
    return model, table


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly feature table (vector ``features``), computed once, for training."""
    _, table = fit_feature_model(build_daily_fact_frame(spark, data_dir))
    return table


def monthly_features(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the feature stages, persist the table they build, and save the fitted stages.

    The saved ``PipelineModel`` reloads and rebuilds the same table from the
    daily fact; the returned table is the persisted one, read from the shared
    checkpoint folder, so the daily work is not repeated to produce it.
    """
    fact = build_daily_fact_frame(spark, data_dir)
    model, table = fit_feature_model(fact)
    model.write().save(model_dir or fresh_dir(spark, "feature_model"))
    return as_feature_rows(table)


def reload_feature_model(path: str) -> PipelineModel:
    """The fitted feature stages saved by ``monthly_features``."""
    return PipelineModel.load(path)


def rebuilt_features(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The feature table of the folder's data with saved stages: stores and years keep the codes a model learnt."""
    return reload_feature_model(path).transform(build_daily_fact_frame(spark, data_dir))


def as_feature_rows(table: DataFrame) -> DataFrame:
    """The feature table's published columns, with ``features`` as an array of doubles."""
    return table.select(
        *MONTH_KEY, "sell_price", F.col("snap").cast("bigint").alias("snap"), "sales",
        "lag_1", "lag_2", "lag_3", "store_id_index", "year_index",
        vector_to_array("features").alias("features"),
    )


MONTHLY_FEATURES_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {WEEKLY_PRICE_SQL},
f AS (
  SELECT cur.id, cur.store AS store_id, cur.dept_id, cur.year, cur.month,
         CASE split_part(cur.store, '_', 1) WHEN 'NRT' THEN cur.snap_NRT WHEN 'CTR' THEN cur.snap_CTR
              WHEN 'STH' THEN cur.snap_STH END AS snap,
         cur.units, avg(wp.sell_price) OVER (PARTITION BY cur.id) AS price
  FROM cur LEFT JOIN wp ON wp.store_id = cur.store AND wp.item_id = cur.item_id AND wp.wm_yr_wk = cur.wm_yr_wk
),
m AS (
  SELECT store_id, dept_id, year, month, sum(units) AS s, avg(price) AS p, CAST(sum(snap) AS BIGINT) AS snap
  FROM f GROUP BY 1, 2, 3, 4
),
l AS (
  SELECT *, CASE WHEN s > 0 THEN ln(s) END AS ls, CASE WHEN p > 0 THEN ln(p) END AS lp FROM m
),
g AS (
  SELECT *, lag(ls, 1) OVER w AS l1, lag(ls, 2) OVER w AS l2, lag(ls, 3) OVER w AS l3
  FROM l WINDOW w AS (PARTITION BY store_id, dept_id ORDER BY year, month)
),
si AS (SELECT store_id, row_number() OVER (ORDER BY count(*) DESC, store_id) - 1 AS store_id_index
       FROM l GROUP BY store_id),
yi AS (SELECT year, row_number() OVER (ORDER BY count(*) DESC, CAST(year AS VARCHAR)) - 1 AS year_index
       FROM l GROUP BY year),
z AS (
  SELECT g.store_id, g.dept_id, g.year, g.month, coalesce(g.lp, 0) AS sell_price, coalesce(g.snap, 0) AS snap,
         coalesce(g.ls, 0) AS sales, coalesce(g.l1, 0) AS lag_1, coalesce(g.l2, 0) AS lag_2, coalesce(g.l3, 0) AS lag_3,
         CAST(si.store_id_index AS DOUBLE) AS store_id_index, CAST(yi.year_index AS DOUBLE) AS year_index
  FROM g JOIN si USING (store_id) JOIN yi USING (year)
)
SELECT *, [CAST(month AS DOUBLE), sell_price, CAST(snap AS DOUBLE), lag_1, lag_2, lag_3, store_id_index, year_index]
          AS features
FROM z
"""


def split_label(spark: SparkSession, data_dir: str, cutoff: int = TEST_FROM,
                validation_from: int = VALIDATION_FROM) -> DataFrame:
    """Label each series' months train/test by year, and train/validation/test with a second cut-off."""
    table = current_daily(spark, data_dir, columns=("item_id", "dept_id")).select(*MONTH_KEY).distinct()
    two = SplitLabel(timeCol="year", cutoff=cutoff, outputCol="split")
    three = SplitLabel(timeCol="year", cutoff=cutoff, validationFrom=validation_from, outputCol="split3")
    return three.transform(two.transform(table))


SPLIT_LABEL_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT DISTINCT store AS store_id, dept_id, year, month,
       CASE WHEN year < 2015 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN year < 2014 THEN 'train' WHEN year < 2015 THEN 'validation' ELSE 'test' END AS split3
FROM cur
"""
