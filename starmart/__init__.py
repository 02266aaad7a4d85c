"""starmart: a sales warehouse built on Spark.

Raw order, product, customer and reference files are loaded into typed
staging tables, reshaped into a star schema (six entity dimensions, a date
and a time-of-day dimension, one fact row per order line), audited, kept
with dimension history, and queried by reporting views and dashboard
queries.  Everything is expressed with Spark's DataFrame, SQL and
Structured Streaming APIs, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
