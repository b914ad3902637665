"""Batch jobs and reports. Each takes a SparkSession and a directory and returns a DataFrame."""
