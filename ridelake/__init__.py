"""Ride-hailing trip analytics on Spark.

The package ingests JSON trip messages, brings trip tables of different
layouts to one declared schema, stores them as Parquet partitioned by
license, and computes demand, tipping and data-quality reports. Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so the same code serves batch jobs and streaming queries.

Sub-packages:

* ``functions`` - column expressions (calendar parts, speed, JSON codec).
* ``operators`` - relational steps: lookups, metrics, reports, sketches,
  graph and learning jobs.
* ``sources`` - trip tables, lookup files, broker topics and databases.
* ``streaming`` - Structured Streaming ingest and live metric tables.
* ``plans`` - composite jobs wired from the pieces above.
"""

__version__ = "0.1.0"
