"""Runnable jobs that wire sources to analytics and models.

A function taking ``(spark, data_dir)`` reads the raw Parquet tables in ``data_dir`` and returns its result. Jobs that
also write output take an ``out_dir``, which defaults to a new directory in the shared scratch space.
"""
