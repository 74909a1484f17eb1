"""Batch jobs and reports, one package per domain.

Every entry point takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Options are keyword
arguments. Each package's ``sql`` module holds equivalent DuckDB reference queries for the tests.
"""
