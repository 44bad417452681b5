"""Entry points that run each job and report against a directory of Parquet tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is read-only:
plans that modify tables use their own copy in the shared scratch directory. Companion ``*_sql``
modules define equivalent DuckDB queries, which the tests use as reference results.
"""
