"""Batch jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write tables take an ``output_dir``.
"""
