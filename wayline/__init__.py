"""wayline: trip-feed analytics on Apache Spark.

Trip providers land CSV files of vehicle trips. wayline cleans those lines
into a day-partitioned fact table and answers mobility questions over it:
similar-trip groups, weekly averages per region or bounding box, the newest
report per busy region, provider coverage, data-quality audits, streaming
upkeep of the same results, and a few graph, clustering and forecasting jobs.

Every operator is a function ``DataFrame -> DataFrame`` built from native
Spark expressions, so Catalyst plans it and nothing passes through the
Spark driver except tiny results (a handful of k-means centres, scalars).
"""

__version__ = "0.1.0"
