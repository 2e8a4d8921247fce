"""The tuned learners as MLlib estimators, so that tuning can be a stage of a ``Pipeline``.

Fitting searches the learner's settings on the rows before ``validationFrom``,
scores them on the rows from it on, and refits the best setting on all rows
given. The fitted stage is MLlib's own regression model: it saves, reloads and
predicts like any other.
"""

from __future__ import annotations

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.tuning import (
    BOOSTED_TRIALS,
    DEFAULT_SEED,
    FOREST_TRIALS,
    SearchResult,
    boosted_settings,
    forest_settings,
    make_boosted,
    make_forest,
    search,
)


class TunedRegressor(Estimator, HasFeaturesCol, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """What both learners share; a subclass names its learner, search space and number of trials."""

    make = None
    settings_of = None
    default_trials = 0

    timeCol = Param(Params._dummy(), "timeCol", "column that orders rows in time", TypeConverters.toString)
    validationFrom = Param(Params._dummy(), "validationFrom", "first time of the validation rows", TypeConverters.toInt)
    numTrials = Param(Params._dummy(), "numTrials", "random settings tried beside the default one", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", seed=DEFAULT_SEED, timeCol="year",
                 validationFrom=None, numTrials=None):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", seed=DEFAULT_SEED, timeCol="year",
                         numTrials=self.default_trials)
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, featuresCol=None, labelCol=None, seed=None, timeCol=None, validationFrom=None, numTrials=None):
        return self._set(**self._input_kwargs)

    def search(self, rows: DataFrame) -> SearchResult:
        """Every setting with its validation error."""
        time, first = F.col(self.getOrDefault("timeCol")), self.getOrDefault("validationFrom")
        settings = self.settings_of(self.getOrDefault("numTrials"), self.getSeed())
        return search(self.make, settings, rows.where(time < first), rows.where(time >= first),
                      features=self.getFeaturesCol(), label=self.getLabelCol(), seed=self.getSeed())

    def refit(self, rows: DataFrame, setting: dict):
        """The learner fitted on all ``rows`` with one setting."""
        return self.make(setting, self.getFeaturesCol(), self.getLabelCol(), self.getSeed()).fit(rows)

    def _fit(self, dataset: DataFrame):
        rows = dataset.select(self.getOrDefault("timeCol"), self.getLabelCol(), self.getFeaturesCol())
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            result = self.search(rows)
            return self.refit(rows, result.settings[result.best])
        finally:
            rows.unpersist()


class TunedForest(TunedRegressor):
    """A random forest with searched depth, number of trees, bins and row sampling."""

    make = staticmethod(make_forest)
    settings_of = staticmethod(forest_settings)
    default_trials = FOREST_TRIALS


class TunedBoostedTrees(TunedRegressor):
    """Gradient-boosted trees with searched depth, learning rate, leaf size and sampling."""

    make = staticmethod(make_boosted)
    settings_of = staticmethod(boosted_settings)
    default_trials = BOOSTED_TRIALS
