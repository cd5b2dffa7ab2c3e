"""Spark jobs, grouped by topic.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` contains the input tables
as Parquet. Jobs that persist tables write them under their ``output_dir`` argument, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
