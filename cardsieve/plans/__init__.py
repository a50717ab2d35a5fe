"""Batch jobs and reports over a directory of tables.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take a
``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB
reference queries for the corresponding job module, and the tests compare their results.
"""
