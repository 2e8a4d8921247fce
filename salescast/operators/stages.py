"""Persistable MLlib stages for the monthly feature pipeline.

Each stage is a thin ``Transformer`` over built-in column expressions, with
typed ``Param``s and default read/write support, so a fitted pipeline saves
and reloads like any MLlib pipeline. Column names are always parameters.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.joins import broadcast_if_few
from salescast.sources.storage import checkpointed


class _Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base: keyword-only constructor and ``setParams``."""

    @keyword_only
    def setParams(self, **kwargs):
        return self._set(**kwargs)


def _weighted_total(column: str, weight: str) -> tuple[Column, Column]:
    """Numerator and denominator of a mean in which each non-NULL value counts ``weight`` times."""
    return F.sum(F.col(column) * F.col(weight)), F.sum(F.when(F.col(column).isNotNull(), F.col(weight)))


class AggregateData(_Stage):
    """Group by ``groupCols`` and apply one named Spark aggregate per column.

    Outputs keep the input column names, in the declared order of
    ``aggCols``; ``mean`` is accepted as an alias of ``avg``. With ``weightCol``,
    averages count each row that many times, so rows that are averages
    themselves give the average of what is behind them.
    """

    groupCols = Param(Params._dummy(), "groupCols", "grouping columns", TypeConverters.toListString)
    aggCols = Param(Params._dummy(), "aggCols", "columns to aggregate", TypeConverters.toListString)
    aggFuncs = Param(Params._dummy(), "aggFuncs", "aggregate function per column", TypeConverters.toListString)
    weightCol = Param(Params._dummy(), "weightCol", "how often a row counts in averages", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, groupCols=None, aggCols=None, aggFuncs=None, weightCol=""):
        super().__init__()
        self._setDefault(weightCol="")
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, groupCols: list[str], expressions: dict[str, str], weightCol: str = "") -> "AggregateData":
        return cls(groupCols=groupCols, aggCols=list(expressions), aggFuncs=list(expressions.values()), weightCol=weightCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols, funcs = self.getOrDefault(self.aggCols), self.getOrDefault(self.aggFuncs)
        if len(cols) != len(funcs):
            raise ValueError("aggCols and aggFuncs must have the same length")
        aggs, weight = [], self.getOrDefault(self.weightCol)
        for c, fn in zip(cols, funcs):
            name = "avg" if fn.lower() == "mean" else fn.lower()
            if name == "avg" and weight:
                aggs.append(F.try_divide(*_weighted_total(c, weight)).alias(c))
            else:
                aggs.append(F.call_function(name, F.col(c)).alias(c))
        return df.groupBy(*self.getOrDefault(self.groupCols)).agg(*aggs)


class Lags(_Stage):
    """Append ``lag_<k>`` for each offset: ``target`` k rows earlier within
    ``partitionCols`` in ascending ``orderCols`` order, else NULL. All lags are
    computed over one window, so they cost a single sort."""

    lags = Param(Params._dummy(), "lags", "row offsets, each at least 1", TypeConverters.toListInt)
    target = Param(Params._dummy(), "target", "column to lag", TypeConverters.toString)
    partitionCols = Param(Params._dummy(), "partitionCols", "series key", TypeConverters.toListString)
    orderCols = Param(Params._dummy(), "orderCols", "time order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, lags=None, target=None, partitionCols=None, orderCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        offsets = self.getOrDefault(self.lags)
        if any(k < 1 for k in offsets):
            raise ValueError("lag offsets must be at least 1")
        w = Window.partitionBy(*self.getOrDefault(self.partitionCols)).orderBy(*self.getOrDefault(self.orderCols))
        target = self.getOrDefault(self.target)
        return df.withColumns({f"lag_{k}": F.lag(target, k).over(w).cast("double") for k in offsets})


class LogTransform(_Stage):
    """Natural log in place, as doubles; values that are not positive become NULL.
    With ``plusOne`` the stage computes ln(1 + x) instead."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to transform", TypeConverters.toListString)
    plusOne = Param(Params._dummy(), "plusOne", "use ln(1 + x)", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols=None, plusOne=False):
        super().__init__()
        self._setDefault(plusOne=False)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        one = self.getOrDefault(self.plusOne)
        out = {}
        for c in self.getOrDefault(self.inputCols):
            x = F.col(c).cast("double")
            out[c] = F.when(x > -1, F.log1p(x)) if one else F.when(x > 0, F.log(x))
        return df.withColumns(out)


class AntiLogTransform(_Stage):
    """``exp`` in place (``exp(x) - 1`` with ``minusOne``), without rounding or bias correction."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to transform", TypeConverters.toListString)
    minusOne = Param(Params._dummy(), "minusOne", "use exp(x) - 1", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols=None, minusOne=False):
        super().__init__()
        self._setDefault(minusOne=False)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fn = F.expm1 if self.getOrDefault(self.minusOne) else F.exp
        return df.withColumns({c: fn(F.col(c)) for c in self.getOrDefault(self.inputCols)})


class ClampNegative(_Stage):
    """Set negative and NULL values of ``column`` to 0 in place, keeping its type; NaN passes."""

    column = Param(Params._dummy(), "column", "column to clamp", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, column=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        name = self.getOrDefault(self.column)
        c = F.col(name)
        zero = F.lit(0).cast(df.schema[name].dataType)
        return df.withColumn(name, F.when(c.isNull() | (c < 0), zero).otherwise(c))


class ZeroFill(_Stage):
    """Set NULL and NaN to 0 in every numeric column (or ``inputCols``); other types stay."""

    inputCols = Param(Params._dummy(), "inputCols", "columns to fill; all numeric when empty",
                      TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        chosen = self.getOrDefault(self.inputCols) or [
            f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)
        ]
        return df.fillna(0, subset=chosen) if chosen else df


class GroupMeanReplace(_Stage):
    """Replace ``column`` with the mean of its non-NULL values over ``groupCols``.

    Rows whose group key is NULL keep their value; an all-NULL group stays
    NULL. With ``weightCol`` each row counts that many times. The mean is a
    window over the group, which suits fine keys such as a listing; for coarse
    keys use ``fill_with_group_mean``.
    """

    column = Param(Params._dummy(), "column", "column to replace", TypeConverters.toString)
    groupCols = Param(Params._dummy(), "groupCols", "group key", TypeConverters.toListString)
    weightCol = Param(Params._dummy(), "weightCol", "how often a row counts", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, column=None, groupCols=None, weightCol=""):
        super().__init__()
        self._setDefault(weightCol="")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        keys, name = self.getOrDefault(self.groupCols), self.getOrDefault(self.column)
        group, weight = Window.partitionBy(*keys), self.getOrDefault(self.weightCol)
        if weight:
            mean = F.try_divide(*[part.over(group) for part in _weighted_total(name, weight)])
        else:
            mean = F.avg(name).over(group)
        has_key = F.lit(True)
        for k in keys:
            has_key = has_key & F.col(k).isNotNull()
        return df.withColumn(name, F.when(has_key, mean).otherwise(F.col(name)))


class _TableWriter(DefaultParamsWriter):
    """Saves a stage's settings with the table it learnt."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.means.write.parquet(f"{path}/means")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> GroupMeanModel:
        model = super().load(path)
        model.means = self.sparkSession.read.parquet(f"{path}/means")
        return model


class GroupMeanModel(Model, MLWritable, MLReadable):
    """Replaces ``column`` with the mean that its group had when the stage was fitted.

    Rows of a group without a learnt mean keep their own value, so new
    listings can be scored. ``means`` has a row per group.
    """

    column, groupCols = GroupMeanReplace.column, GroupMeanReplace.groupCols

    def __init__(self, means: DataFrame | None = None):
        super().__init__()
        self.means = means

    def _transform(self, df: DataFrame) -> DataFrame:
        keys, name = self.getOrDefault(self.groupCols), self.getOrDefault(self.column)
        joined = df.join(broadcast_if_few(self.means.withColumnRenamed(name, "_mean")), keys, "left")
        return joined.withColumn(name, F.coalesce("_mean", name)).select(df.columns)

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class GroupMean(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each group's mean of ``column``; see ``GroupMeanModel``. NULLs don't count, ``weightCol`` says how often a row does."""

    column, groupCols, weightCol = GroupMeanReplace.column, GroupMeanReplace.groupCols, GroupMeanReplace.weightCol

    @keyword_only
    def __init__(self, *, column=None, groupCols=None, weightCol=""):
        super().__init__()
        self._setDefault(weightCol="")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> GroupMeanModel:
        keys, name = self.getOrDefault(self.groupCols), self.getOrDefault(self.column)
        known = dataset.where(F.col(name).isNotNull())
        weight = self.getOrDefault(self.weightCol)
        mean = F.try_divide(*_weighted_total(name, weight)) if weight else F.avg(name)
        return self._copyValues(GroupMeanModel(checkpointed(known.groupBy(*keys).agg(mean.alias(name)))))


class Settle(_Stage):
    """Passes rows on from the shared checkpoint folder, so that later stages don't work out the earlier ones again."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return checkpointed(df)


class SplitLabel(_Stage):
    """Label rows by a time cut-off: ``train`` before ``cutoff``, ``test`` from it.

    With ``validationFrom`` set, rows from that value up to the cut-off are
    ``validation``. A NULL time gives a NULL label.
    """

    timeCol = Param(Params._dummy(), "timeCol", "time column", TypeConverters.toString)
    cutoff = Param(Params._dummy(), "cutoff", "first test value", TypeConverters.toInt)
    validationFrom = Param(Params._dummy(), "validationFrom", "first validation value", TypeConverters.toInt)
    outputCol = Param(Params._dummy(), "outputCol", "label column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, timeCol="year", cutoff=None, validationFrom=None, outputCol="split"):
        super().__init__()
        self._setDefault(timeCol="year", outputCol="split")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        t = F.col(self.getOrDefault(self.timeCol))
        cut = self.getOrDefault(self.cutoff)
        label = F.when(t >= cut, F.lit("test"))
        if self.isDefined(self.validationFrom) and self.getOrDefault(self.validationFrom) is not None:
            label = label.when(t >= self.getOrDefault(self.validationFrom), F.lit("validation"))
        label = label.when(t.isNotNull(), F.lit("train"))
        return df.withColumn(self.getOrDefault(self.outputCol), label)


def split_by_year(df: DataFrame, year: int, col: str = "year") -> tuple[DataFrame, DataFrame]:
    """``(rows before year, rows from year)``; a NULL year lands in neither."""
    return df.where(F.col(col) < year), df.where(F.col(col) >= year)


def fill_with_group_mean(df: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """Fill NULLs of ``column`` with the mean over ``keys``, leaving known values.

    For coarse keys (a store) the means are a small aggregate joined back on
    the key, so no task has to hold a whole group as a window would.
    Adds ``imputed``: true where a value was filled.
    """
    means = df.groupBy(*keys).agg(F.avg(column).alias("_mean"))
    joined = df.join(means, keys, "left")
    filled = F.col(column).isNull() & F.col("_mean").isNotNull()
    return joined.withColumn("imputed", filled).withColumn(column, F.coalesce(column, "_mean")).drop("_mean")
