"""Batch jobs and reports.

Each query takes a Spark session and ``data_dir``, the input data lake, and returns a DataFrame. Queries that
write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
