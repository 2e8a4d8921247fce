"""The saved feature stages reload and rebuild exactly the table the job returned."""

from __future__ import annotations

from pyspark.testing import assertDataFrameEqual

from salescast.plans.exploration import build_daily_fact_frame
from salescast.plans.features import as_feature_rows, monthly_features, reload_feature_model


def test_saved_feature_stages_rebuild_the_table(spark, sf_small, tmp_path):
    path = str(tmp_path / "feature_model")
    table = monthly_features(spark, sf_small, model_dir=path)
    rebuilt = as_feature_rows(reload_feature_model(path).transform(build_daily_fact_frame(spark, sf_small)))
    assertDataFrameEqual(rebuilt, table, checkRowOrder=False)
