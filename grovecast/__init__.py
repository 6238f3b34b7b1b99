"""Profiling, feature engineering, random-forest tuning and scoring on Spark.

The package provides three prediction jobs (road congestion, retail sales and sensor states),
reports on their input data, and the underlying DataFrame operators.
"""

__version__ = "0.1.0"
