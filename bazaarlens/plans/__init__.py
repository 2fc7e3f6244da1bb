"""Runnable jobs. Each takes a SparkSession and an input location, and returns a DataFrame.

Jobs that write files accept an optional output path. By default they write to a scratch directory
under ``spark.checkpoint.dir`` that is kept until the application ends.
"""
