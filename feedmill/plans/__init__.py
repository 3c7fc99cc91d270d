"""Predefined plans that run each job and report against a warehouse directory of Parquet tables.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output
use a new directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql``
with equivalent DuckDB queries, which the tests use as reference results.
"""
