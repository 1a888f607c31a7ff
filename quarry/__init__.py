"""quarry: reusable Spark DataFrame jobs for cleansing, reporting, statistics,
machine learning and stream word counts over raw text and tabular inputs.

Every job is a function that takes a SparkSession (or DataFrames) and returns a
DataFrame, so Catalyst plans the whole job and nothing passes through the
driver except model-sized results.
"""

__version__ = "0.1.0"
