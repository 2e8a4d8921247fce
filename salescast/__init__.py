"""salescast: monthly sales forecasting for many stores and departments on Spark.

Subpackages:
  sources    declared-schema readers, CSV in and out, validated ingestion, storage layout
  functions  column expressions (store from listing key, clamped units, UTC dates)
  operators  DataFrame operators and persistable MLlib stages
  plans      the jobs: each takes a SparkSession and a data folder and returns a DataFrame
  streaming  Structured Streaming versions of the ingestion and running totals
"""
