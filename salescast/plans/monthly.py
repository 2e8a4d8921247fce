"""Monthly series jobs: gap filling, growth, lag features and naive yardsticks.

All of them start from ``fill_missing_months``: one row per store-department
series and month, from the series' first month through the last complete
month, missing months as zero units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.functions.columns import safe_ratio
from salescast.operators.series import SERIES_KEYS, calendar_lags, fill_months, last_complete_month, monthly_units
from salescast.plans.common import CURRENT_ROWS_SQL, current_daily, latest_sales_date
from salescast.sources.literal import literal_table

TEST_FROM_YEAR = 2015


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series, one row per month through the last complete month, gaps as zero units."""
    rows = current_daily(spark, data_dir, columns=("item_id", "dept_id", "sales"))
    last = last_complete_month(latest_sales_date(spark, data_dir))
    return fill_months(monthly_units(rows), last)


# DuckDB: the gap-filled monthly series (used by the jobs built on it).
FILLED_SQL = f"""
{CURRENT_ROWS_SQL},
mu AS (SELECT store AS store_id, dept_id, year * 12 + month - 1 AS m, sum(units) AS units FROM cur GROUP BY 1, 2, 3),
lc AS (
  SELECT CASE WHEN max(date) = last_day(max(date)) THEN year(max(date)) * 12 + month(max(date)) - 1
              ELSE year(max(date)) * 12 + month(max(date)) - 2 END AS last_m
  FROM cur
),
fs AS (SELECT store_id, dept_id, min(m) AS first_m FROM mu, lc WHERE m <= lc.last_m GROUP BY 1, 2),
sp AS (SELECT store_id, dept_id, unnest(generate_series(first_m, (SELECT last_m FROM lc))) AS m FROM fs),
filled AS (
  SELECT sp.store_id, sp.dept_id, CAST(sp.m // 12 AS INTEGER) AS year, CAST(sp.m % 12 + 1 AS INTEGER) AS month,
         sp.m, CAST(coalesce(mu.units, 0) AS BIGINT) AS units, mu.units IS NULL AS filled
  FROM sp LEFT JOIN mu USING (store_id, dept_id, m)
)"""

FILL_MISSING_MONTHS_SQL = f"""
WITH {FILLED_SQL}
SELECT store_id, dept_id, year, month, units, filled FROM filled
"""


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of monthly units, where the series has the month a year earlier."""
    filled = calendar_lags(fill_missing_months(spark, data_dir), "units", [12], prefix="ly_")
    out = filled.where(F.col("ly_12").isNotNull())
    return out.select(
        *SERIES_KEYS, "year", "month", "units",
        F.col("ly_12").alias("units_last_year"),
        (safe_ratio(F.col("units"), F.col("ly_12")) - 1).alias("growth"),
    )


YOY_GROWTH_SQL = f"""
WITH {FILLED_SQL}
SELECT a.store_id, a.dept_id, a.year, a.month, a.units, b.units AS units_last_year,
       CASE WHEN b.units = 0 THEN NULL ELSE a.units / b.units - 1 END AS growth
FROM filled a JOIN filled b ON a.store_id = b.store_id AND a.dept_id = b.dept_id AND b.m = a.m - 12
"""


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasting features over the gap-filled series: y = ln(1 + units) and its
    values one, two and three calendar months earlier (rows with all three)."""
    return lag_features_of(fill_missing_months(spark, data_dir))


def lag_features_of(filled: DataFrame) -> DataFrame:
    """``calendar_lag_features`` over an already gap-filled monthly table."""
    filled = filled.withColumn("y", F.log1p(F.col("units").cast("double")))
    lagged = calendar_lags(filled, "y", [1, 2, 3])
    out = lagged.where(F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull() & F.col("lag_3").isNotNull())
    return out.select(*SERIES_KEYS, "year", "month", "y", "lag_1", "lag_2", "lag_3",
                      F.col("month").alias("month_of_year"))


CALENDAR_LAG_FEATURES_SQL = f"""
WITH {FILLED_SQL},
y AS (SELECT *, ln(1 + units) AS y FROM filled)
SELECT a.store_id, a.dept_id, a.year, a.month, a.y, b.y AS lag_1, c.y AS lag_2, d.y AS lag_3, a.month AS month_of_year
FROM y a
JOIN y b ON b.store_id = a.store_id AND b.dept_id = a.dept_id AND b.m = a.m - 1
JOIN y c ON c.store_id = a.store_id AND c.dept_id = a.dept_id AND c.m = a.m - 2
JOIN y d ON d.store_id = a.store_id AND d.dept_id = a.dept_id AND d.m = a.m - 3
"""


def _scored_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = fill_missing_months(spark, data_dir)
    return calendar_lags(filled, "units", [1, 2, 3, 12])


def mape_by_series(spark: SparkSession, data_dir: str, test_from: int = TEST_FROM_YEAR) -> DataFrame:
    """Per series, the error of the last-month forecast over the test years."""
    rows = _scored_naive(spark, data_dir).where(F.col("year") >= test_from)
    scored = (F.col("units") > 0) & F.col("lag_1").isNotNull()
    ape = F.abs(F.col("units") - F.col("lag_1")) / F.col("units")
    return rows.groupBy(*SERIES_KEYS).agg(
        F.avg(F.when(scored, ape)).alias("mape"),
        F.count_if(scored).alias("rows_scored"),
    )


MAPE_BY_SERIES_SQL = f"""
WITH {FILLED_SQL},
s AS (SELECT a.store_id, a.dept_id, a.units, b.units AS pred FROM filled a
      LEFT JOIN filled b ON b.store_id = a.store_id AND b.dept_id = a.dept_id AND b.m = a.m - 1
      WHERE a.year >= 2015)
SELECT store_id, dept_id,
       avg(CASE WHEN units > 0 AND pred IS NOT NULL THEN abs(units - pred) / units END) AS mape,
       count(*) FILTER (WHERE units > 0 AND pred IS NOT NULL) AS rows_scored
FROM s GROUP BY 1, 2
"""


def naive_baseline_scores(spark: SparkSession, data_dir: str, test_from: int = TEST_FROM_YEAR) -> DataFrame:
    """MAPE of the last-month, same-month-last-year and three-month-mean forecasts on the test years."""
    rows = _scored_naive(spark, data_dir).where((F.col("year") >= test_from) & (F.col("units") > 0))
    preds = {
        "last_month": F.col("lag_1").cast("double"),
        "seasonal": F.col("lag_12").cast("double"),
        "mean_3": (F.col("lag_1") + F.col("lag_2") + F.col("lag_3")) / 3.0,
    }
    stacked = rows.select(
        "units",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("predictor"), expr.alias("prediction")) for name, expr in preds.items()])
        ).alias("p"),
    )
    ape = F.abs(F.col("units") - F.col("p.prediction")) / F.col("units")
    scores = stacked.where(F.col("p.prediction").isNotNull()).groupBy(F.col("p.predictor").alias("predictor")).agg(
        F.avg(ape).alias("mape"), F.count(F.lit(1)).alias("rows_scored")
    )
    names = literal_table(spark, [(n,) for n in preds], T.StructType([T.StructField("predictor", T.StringType())]))
    out = names.join(scores, "predictor", "left")
    return out.select("predictor", "mape", F.coalesce("rows_scored", F.lit(0)).cast("bigint").alias("rows_scored"))


NAIVE_BASELINE_SCORES_SQL = f"""
WITH {FILLED_SQL},
t AS (
  SELECT a.units, b1.units AS l1, b2.units AS l2, b3.units AS l3, b12.units AS l12
  FROM filled a
  LEFT JOIN filled b1 ON b1.store_id = a.store_id AND b1.dept_id = a.dept_id AND b1.m = a.m - 1
  LEFT JOIN filled b2 ON b2.store_id = a.store_id AND b2.dept_id = a.dept_id AND b2.m = a.m - 2
  LEFT JOIN filled b3 ON b3.store_id = a.store_id AND b3.dept_id = a.dept_id AND b3.m = a.m - 3
  LEFT JOIN filled b12 ON b12.store_id = a.store_id AND b12.dept_id = a.dept_id AND b12.m = a.m - 12
  WHERE a.year >= 2015 AND a.units > 0
)
SELECT 'last_month' AS predictor, avg(abs(units - l1) / units) FILTER (WHERE l1 IS NOT NULL) AS mape,
       count(*) FILTER (WHERE l1 IS NOT NULL) AS rows_scored FROM t
UNION ALL SELECT 'seasonal', avg(abs(units - l12) / units) FILTER (WHERE l12 IS NOT NULL),
       count(*) FILTER (WHERE l12 IS NOT NULL) FROM t
UNION ALL SELECT 'mean_3', avg(abs(units - (l1 + l2 + l3) / 3.0) / units) FILTER (WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL),
       count(*) FILTER (WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL) FROM t
"""
