"""Structured Streaming versions of the ingest and the running reports.

Sources are landing feeds: folders where every arriving file (or landing-log
entry) adds Parquet files, picked up oldest first. Sinks are either Spark's
exactly-once file sink (the fact table) or a merge sink that folds each
micro-batch's changed rows into a keyed table.
"""
