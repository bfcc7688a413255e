"""quarry: data preparation, statistics and modelling jobs on Spark.

Every job is a function from tables (Spark DataFrames read from Parquet, CSV,
JSON or text) to a DataFrame, written with Spark SQL expressions so Catalyst
can prune columns, push filters into scans and plan the shuffles.
"""

__version__ = "0.1.0"
