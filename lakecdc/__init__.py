"""Change-data-capture and keyed lake-table maintenance on Spark.

Bus position reports travel from a JSON vehicle feed into an operational table, out of it as
change envelopes on a topic, and into a route-partitioned lake table that SQL and dashboards
read. Every step here is a Spark DataFrame job: sources, projections, keyed upserts, streaming
sinks and the analytics that run over the resulting tables.
"""

__all__ = ["schemas", "session"]
