"""Tabular profiling, preparation, model selection and scoring as Spark jobs.

Every operator takes and returns Spark DataFrames (or is a fitted
estimator over them), so the work is planned by Catalyst and runs on the
cluster; only small fitted statistics (per column, class or cluster) ever
reach the Spark driver.
"""

__version__ = "0.1.0"
