"""Spark job definitions.

Each job is a function that takes a SparkSession and a directory of input tables and returns a
DataFrame. Jobs that write tables or models also take an output directory.
"""
