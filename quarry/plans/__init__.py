"""End-to-end jobs, one module per data domain.

Each public job takes ``(spark, data_dir)``, reads the Parquet tables it needs
from ``data_dir`` and returns a DataFrame.  Lower-level functions in the same
modules take DataFrames, so callers can plug in other sources.  Module-level
``*_SQL`` constants state the same results in portable SQL over tables named
as the inputs; the test suite checks the jobs against them.
"""
