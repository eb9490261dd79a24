"""Runnable jobs: each takes a SparkSession and the folder of the feed tables.

``reports`` holds the read-only reports, ``etl`` the jobs that write the fact
and summary tables, and ``saved_sql`` the saved-query and console report runs.
"""
