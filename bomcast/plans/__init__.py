"""Read-only reports. Each takes a SparkSession and the table location, and returns a DataFrame.

Each ``*_sql`` module provides DuckDB reference queries for testing its sibling module's reports.
"""
