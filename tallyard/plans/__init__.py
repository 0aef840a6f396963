"""Named queries: functions that take a SparkSession and a dataset directory and return a DataFrame.

They bind the reports and jobs to stored tables, and ``python -m tallyard query`` runs them by
name. Where supported, ``start_date`` and ``end_date`` are optional, inclusive UTC dates.
The ``sql`` directory holds DuckDB reference implementations of most queries for comparison tests.
"""
