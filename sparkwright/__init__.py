"""sparkwright: DataFrame and Structured Streaming jobs for record cleaning,
log analysis, customer and rating statistics, data movement and model fitting.

Every job is a function from DataFrames (or a SparkSession plus a data folder)
to a DataFrame, built from Spark's built-in operators so that Catalyst can push
filters into scans, prune columns and plan joins and aggregations itself.
"""

__version__ = "0.1.0"
