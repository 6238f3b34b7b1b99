"""Jobs and reports, with one package per domain.

A *report* is a function of ``(spark, data_dir)`` that reads the Parquet tables in that directory
and returns a DataFrame. A *job* takes raw input paths and an output path. Each package's ``sql``
module reimplements its exact reports in DuckDB SQL as a reference for the tests.
"""
