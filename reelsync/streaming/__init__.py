"""Structured Streaming jobs.

Each job is a class with an idempotent ``apply`` method that processes one micro-batch. State is kept in stored
tables with no watermark, so late data is never dropped. Each class has a companion function that takes
``(spark, data_dir)``, replays a stored log through the job and returns the result.
"""
