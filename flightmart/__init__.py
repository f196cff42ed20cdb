"""flightmart: an airline on-time performance warehouse built on Spark.

Raw flight rows, an airline registry and an airport code list are cleaned,
checked and loaded into a Parquet star schema (one flight fact, three
dimensions).  On top of it sit reports on delays, cancellations, the route
network and the delivery feed itself.  Every job is a DataFrame plan over
built-in Spark expressions, so Catalyst and the cluster do the heavy lifting.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
