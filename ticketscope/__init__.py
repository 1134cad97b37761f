"""ticketscope: clickstream and ticket-sales analytics on Spark.

The library cleans a web shop's raw click log and business exports into typed,
partitioned tables, and computes conversion funnels, show rankings, traffic
anomalies, campaign attribution, log dashboards and data-quality checks from
them.  Everything is expressed with DataFrame operations so Catalyst and AQE
plan the work; the same transformations serve batch jobs and micro-batches of
the streaming jobs.

Layout:

* ``functions`` - column expressions (lenient casts, time parsing, URL and
  payload parsing, rounding).
* ``sources`` - readers and writers for the raw inputs and stored tables.
* ``operators`` - reusable DataFrame operators (dedup, skew-safe running
  windows, distributed rank, row replication, rule classification).
* ``plans`` - the analytical products, cleaning steps and batch jobs.
* ``streaming`` - live ingestion and continuously refreshed log metrics.
* ``queries`` - one entry point per product taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
