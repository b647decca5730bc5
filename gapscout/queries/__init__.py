"""Predefined queries. Each takes a SparkSession and a source table directory and returns a DataFrame.

All other parameters are keyword arguments with defaults, exposed as command-line options.
Queries that write tables take ``out``, the warehouse root. If it is omitted, tables are written to shared
scratch storage that lasts for the lifetime of the Spark application.
"""
