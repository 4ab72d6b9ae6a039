"""Entry points for running each job and report on a directory of Parquet input tables.

Each function takes a SparkSession and the input directory and returns a DataFrame. The directory is never modified:
jobs write their output to a new workspace under ``spark.checkpoint.dir``.
"""
