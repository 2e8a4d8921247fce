"""The tuned learners as pipeline stages, and interval widths."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from salescast.operators.learners import TunedBoostedTrees, TunedForest
from salescast.operators.tuning import FOREST_DEFAULT, make_forest


@pytest.mark.parametrize("learner", [TunedForest, TunedBoostedTrees])
def test_learner_is_tuned_inside_a_pipeline_and_reloads(spark, tmp_path, learner):
    rows = spark.range(120).select(
        (F.lit(2012) + F.col("id") % 3).cast("int").alias("year"), (F.col("id") % 10).cast("double").alias("x"),
        (F.col("id") % 10 * 2 + 1).cast("double").alias("y"),
    )
    tuned = learner(labelCol="y", timeCol="year", validationFrom=2014, numTrials=1)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"), tuned])
    pipeline.write().save(str(tmp_path / "pipeline"))
    fitted = Pipeline.load(str(tmp_path / "pipeline")).fit(rows)
    fitted.write().save(str(tmp_path / "fitted"))
    order = ["year", "x"]
    first = [r.prediction for r in fitted.transform(rows).orderBy(*order).collect()]
    again = [r.prediction for r in PipelineModel.load(str(tmp_path / "fitted")).transform(rows).orderBy(*order).collect()]
    assert first == again
    assert max(first) - min(first) > 5


def test_forest_keeps_tree_nodes_with_the_rows(spark):
    """Sending all trees to the executors at every step fills the driver; where the nodes are kept must not change the forest."""
    rows = spark.range(200).selectExpr("array(double(id % 7), double(id % 11)) AS x", "double(id % 7 + id % 3) AS y")
    rows = rows.select(array_to_vector("x").alias("features"), "y").coalesce(1)
    forest = make_forest(FOREST_DEFAULT, "features", "y", 1)
    assert forest.getCacheNodeIds()
    assert forest.fit(rows).toDebugString.split("\n")[1:] == forest.copy({forest.cacheNodeIds: False}).fit(rows).toDebugString.split("\n")[1:]
