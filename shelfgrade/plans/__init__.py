"""Batch jobs. Each takes a SparkSession and an archive root path, and returns its result.

Jobs that write tables also take an output path. It defaults to a new directory under
``spark.checkpoint.dir``, which is convenient for trial runs.
"""
