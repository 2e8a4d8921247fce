"""Mean absolute percentage error as an MLlib evaluator and as a grouped aggregate.

MAPE is a fraction: the mean over scored rows of ``|(label - prediction) / label|``.
Rows with a NULL label or prediction, or a zero label, are skipped (division
by zero is guarded, so ANSI mode never raises); with no scored rows the
value is None. Lower is better, which the evaluator states so that tuners
choose the best model, not the worst.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ape(label: Column, prediction: Column) -> Column:
    """Absolute percentage error of a row; NULL when the label is 0 or either side is NULL."""
    return F.abs(F.try_divide(label - prediction, F.when(label != 0, label)))


def mape_by(df: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MAPE and scored-row count per group of ``keys`` (one distributed aggregation)."""
    e = ape(F.col(label), F.col(prediction))
    return df.groupBy(*keys).agg(F.avg(e).alias("mape"), F.count(e).alias("rows_scored"))


class MAPE(Evaluator, DefaultParamsReadable, DefaultParamsWritable):
    """MLlib evaluator for MAPE; ``isLargerBetter`` is False."""

    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction")
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, labelCol="label", predictionCol="prediction"):
        return self._set(**self._input_kwargs)

    def _evaluate(self, dataset: DataFrame):
        e = ape(F.col(self.getOrDefault(self.labelCol)), F.col(self.getOrDefault(self.predictionCol)))
        return dataset.agg(F.avg(e)).first()[0]

    def isLargerBetter(self) -> bool:
        return False
