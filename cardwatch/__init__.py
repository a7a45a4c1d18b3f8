"""Card-payment fraud analytics on Spark.

The package turns raw payment feeds (JSON, CSV and multi-line text deliveries, a
message topic) into typed transactions, labels them with three fraud rules,
trains and applies a logistic-regression model in batch and on a stream, keeps
the newest scored version of every transaction in a keyed table and reports on
it per card holder and terminal.

Everything is expressed with DataFrames, Spark SQL functions, MLlib and
Structured Streaming, so Catalyst plans each job and the work scales with the
cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
