"""Feature stages, splits, indexing and MAPE on small hand-built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.testing import assertDataFrameEqual

from salescast.operators.metrics import MAPE, mape_by
from salescast.sources.literal import literal_table
from salescast.operators.stages import (
    AggregateData,
    AntiLogTransform,
    ClampNegative,
    GroupMeanReplace,
    Lags,
    LogTransform,
    SplitLabel,
    ZeroFill,
    fill_with_group_mean,
    split_by_year,
)

# Small store, department and month figures.
ROLLUP_SCHEMA = "store_id string, dept_id string, year int, month int, sales double, sell_price double, snapWI bigint"
ROLLUP_ROWS = [
    ("CA_1", "HOBBIES_1", 2014, 1, 120.0, 152.25, 1300),
    ("CA_1", "HOBBIES_1", 2014, 2, 320.0, 252.25, 2300),
    ("CA_1", "HOBBIES_1", 2014, 3, 430.0, 352.25, 3300),
    ("TX_1", "HOBBIES_2", 2014, 1, 540.0, 752.25, 4300),
    ("TX_1", "HOBBIES_2", 2015, 2, 630.0, 352.25, 5300),
    ("TX_1", "HOBBIES_2", 2015, 4, 740.0, 752.25, 6300),
]


def test_rollup_one_row_per_group_keeps_values_and_names(spark):
    df = spark.createDataFrame(ROLLUP_ROWS, ROLLUP_SCHEMA)
    stage = AggregateData.of(["store_id", "dept_id", "year", "month"],
                             {"sales": "sum", "sell_price": "mean", "snapWI": "sum"})
    out = stage.transform(df)
    assert out.columns == ["store_id", "dept_id", "year", "month", "sales", "sell_price", "snapWI"]
    assert dict(out.dtypes)["snapWI"] == "bigint"
    assertDataFrameEqual(out, df, checkRowOrder=False)


def test_rollup_really_aggregates(spark):
    df = spark.createDataFrame(
        [("A", "D", 2014, 1, 1.0, 2.0, 1), ("A", "D", 2014, 1, 3.0, 4.0, 0), ("A", "D", 2014, 2, 5.0, None, 1)],
        ROLLUP_SCHEMA,
    )
    out = AggregateData.of(["store_id", "dept_id", "year", "month"],
                           {"sales": "sum", "sell_price": "mean", "snapWI": "sum"}).transform(df)
    got = {(r.month): (r.sales, r.sell_price, r.snapWI) for r in out.collect()}
    assert got == {1: (4.0, 3.0, 1), 2: (5.0, None, 1)}


def test_group_mean_replaces_every_price(spark):
    rows = [
        ("FOODS_1_001_CA_1", "HOBBIES_1", 2014, 1, 120.0, 152.25),
        ("FOODS_1_001_CA_1", "HOBBIES_1", 2014, 2, 320.0, 252.25),
        ("FOODS_1_001_CA_2", "HOBBIES_1", 2014, 1, 430.0, 352.25),
        ("FOODS_1_001_CA_2", "HOBBIES_1", 2014, 2, 540.0, 752.25),
    ]
    df = spark.createDataFrame(rows, "id string, dept_id string, year int, month int, sales double, sell_price double")
    out = GroupMeanReplace(column="sell_price", groupCols=["id"]).transform(df)
    got = sorted((r.id, r.month, r.sell_price) for r in out.collect())
    assert [p for _, _, p in got] == [202.25, 202.25, 552.25, 552.25]


def test_group_mean_nulls_and_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 2.0), ("a", None), ("a", 4.0), ("b", None), (None, 7.0)], "id string, sell_price double"
    )
    replaced = {(r.id, i): r.sell_price for i, r in enumerate(
        GroupMeanReplace(column="sell_price", groupCols=["id"]).transform(df).orderBy("id", "sell_price").collect())}
    values = sorted(replaced.items(), key=lambda kv: (str(kv[0][0]), kv[0][1]))
    assert [v for (k, _), v in values if k == "a"] == [3.0, 3.0, 3.0]
    assert [v for (k, _), v in values if k == "b"] == [None]
    assert [v for (k, _), v in values if k is None] == [7.0]
    filled = fill_with_group_mean(df, "sell_price", ["id"]).where(F.col("id") == "a")
    assert sorted(r.sell_price for r in filled.collect()) == [2.0, 3.0, 4.0]
    assert sorted(r.imputed for r in filled.collect()) == [False, False, True]


def test_lags_two_series_with_leading_nulls(spark):
    rows = [
        ("CA_1", "HOBBIES_1", 2014, 1, 120.0), ("CA_1", "HOBBIES_1", 2014, 2, 320.0),
        ("CA_1", "HOBBIES_1", 2014, 3, 430.0), ("CA_1", "HOBBIES_1", 2014, 4, 540.0),
        ("TX_1", "HOBBIES_2", 2015, 1, 630.0), ("TX_1", "HOBBIES_2", 2015, 2, 740.0),
    ]
    df = spark.createDataFrame(rows, "store_id string, dept_id string, year int, month int, sales double")
    out = Lags(lags=[1, 2, 3], target="sales", partitionCols=["store_id", "dept_id"],
               orderCols=["year", "month"]).transform(df)
    got = sorted((r.store_id, r.month, r.lag_1, r.lag_2, r.lag_3) for r in out.collect())
    assert got == [
        ("CA_1", 1, None, None, None), ("CA_1", 2, 120.0, None, None), ("CA_1", 3, 320.0, 120.0, None),
        ("CA_1", 4, 430.0, 320.0, 120.0), ("TX_1", 1, None, None, None), ("TX_1", 2, 630.0, None, None),
    ]


def test_lags_count_rows_not_months_and_reject_bad_offsets(spark):
    df = spark.createDataFrame([("A", 2014, 1, 10.0), ("A", 2014, 2, 20.0), ("A", 2014, 4, 40.0)],
                               "s string, year int, month int, sales double")
    out = Lags(lags=[1], target="sales", partitionCols=["s"], orderCols=["year", "month"]).transform(df)
    assert {r.month: r.lag_1 for r in out.collect()}[4] == 20.0
    with pytest.raises(ValueError):
        Lags(lags=[0], target="sales", partitionCols=["s"], orderCols=["year"]).transform(df)


def test_zero_fill_numeric_only(spark):
    schema = "sales double, snap_WI bigint, lag_1 double, sell_price double, lag_2 double, lag_3 double, name string"
    rows = [
        (None, None, 200.0, 152.25, 150.0, None, None),
        (1528.5, 1540, None, None, 120.0, None, "x"),
        (1254.0, None, 400.5, None, 110.0, 123.5, None),
        (None, 2450, None, 1450.5, 240.0, 1.345, "y"),
        (float("nan"), 1, 1.0, 1.0, 1.0, 1.0, "z"),
    ]
    out = ZeroFill().transform(spark.createDataFrame(rows, schema)).collect()
    assert [r.sales for r in out] == [0.0, 1528.5, 1254.0, 0.0, 0.0]
    assert [r.snap_WI for r in out] == [0, 1540, 0, 2450, 1]
    assert [r.name for r in out] == [None, "x", None, "y", "z"]


def test_clamp_negative(spark):
    df = spark.createDataFrame([(-5600,), (18750,), (-460,), (1750,), (-600,), (3750,)], "sales bigint")
    out = ClampNegative(column="sales").transform(df)
    assert [r.sales for r in out.collect()] == [0, 18750, 0, 1750, 0, 3750]
    assert out.dtypes == [("sales", "bigint")]
    odd = spark.createDataFrame([(None,), (0.0,), (float("nan"),)], "sales double")
    got = [r.sales for r in ClampNegative(column="sales").transform(odd).collect()]
    assert got[:2] == [0.0, 0.0] and math.isnan(got[2])


def test_log_and_antilog(spark):
    df = spark.createDataFrame([(5600,), (18750,), (0,), (-1,), (None,)], "sales bigint")
    out = [r.sales for r in LogTransform(inputCols=["sales"]).transform(df).collect()]
    assert [round(v, 3) for v in out[:2]] == [8.631, 9.839] and out[2:] == [None, None, None]
    back = spark.createDataFrame([(7.065613363597717,), (7.212294468500341,), (7.355641102974253,), (None,)],
                                 "sales double")
    got = [r.sales for r in AntiLogTransform(inputCols=["sales"]).transform(back).collect()]
    assert [round(v, 1) for v in got[:3]] == [1171.0, 1356.0, 1565.0] and got[3] is None
    pair = spark.createDataFrame([(0.0, 3.0)], "a double, b double")
    one = AntiLogTransform(inputCols=["a", "b"], minusOne=True).transform(
        LogTransform(inputCols=["a", "b"], plusOne=True).transform(pair)).first()
    assert one.a == pytest.approx(0.0) and one.b == pytest.approx(3.0)


def test_split_by_year_and_label(spark):
    df = spark.createDataFrame([(2013,), (2014,), (2015,), (2016,), (None,)], "year int")
    train, test = split_by_year(df, 2015)
    assert sorted(r.year for r in train.collect()) == [2013, 2014]
    assert sorted(r.year for r in test.collect()) == [2015, 2016]
    labelled = SplitLabel(cutoff=2015, validationFrom=2014, outputCol="s").transform(df)
    assert {r.year: r.s for r in labelled.collect()} == {
        2013: "train", 2014: "validation", 2015: "test", 2016: "test", None: None}


def test_string_indexer_frequency_then_text_order(spark):
    df = spark.createDataFrame([(9,), (9,), (10,), (10,), (3,)], "year int")
    model = StringIndexer(inputCol="year", outputCol="i", stringOrderType="frequencyDesc").fit(df)
    assert {r.year: r.i for r in model.transform(df).collect()} == {10: 0.0, 9: 1.0, 3: 2.0}


def test_mape_value_and_guards(spark):
    rows = [(152.25, 130.25), (252.25, 250.35), (352.25, 400.5), (752.25, 800.5), (352.25, 405.5), (752.25, 752.5)]
    df = spark.createDataFrame(rows, "prediction double, actual double")
    ev = MAPE(labelCol="actual", predictionCol="prediction")
    assert round(ev.evaluate(df), 3) == 0.081
    assert ev.evaluate(df) == pytest.approx(0.0814827, abs=1e-7)
    assert ev.isLargerBetter() is False
    zero = spark.createDataFrame([(1.0, 0.0), (1.0, 2.0)], "prediction double, actual double")
    assert ev.evaluate(zero) == pytest.approx(0.5)
    assert ev.evaluate(zero.limit(0)) is None
    grouped = mape_by(zero.withColumn("g", F.lit("x")), ["g"], label="actual").first()
    assert grouped.rows_scored == 1 and grouped.mape == pytest.approx(0.5)


def test_pipeline_of_stages_saves_and_reloads(spark, tmp_path):
    df = spark.createDataFrame(ROLLUP_ROWS, ROLLUP_SCHEMA)
    pipe = Pipeline(stages=[
        ClampNegative(column="sales"),
        AggregateData.of(["store_id", "dept_id", "year", "month"], {"sales": "sum", "sell_price": "avg"}),
        LogTransform(inputCols=["sales"]),
        Lags(lags=[1, 2], target="sales", partitionCols=["store_id", "dept_id"], orderCols=["year", "month"]),
        ZeroFill(),
        SplitLabel(cutoff=2015),
    ])
    model = pipe.fit(df)
    path = str(tmp_path / "pipe")
    model.write().save(path)
    again = PipelineModel.load(path)
    assertDataFrameEqual(again.transform(df), model.transform(df), checkRowOrder=False)


def test_literal_table_keeps_rows_and_types(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.DoubleType())])
    df = literal_table(spark, [(1, "x", None), (2, None, 0.5)], schema)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]
    assert [tuple(r) for r in df.collect()] == [(1, "x", None), (2, None, 0.5)]
    assert literal_table(spark, [], schema).count() == 0
