"""Column sets of the vehicle report as it moves through the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a report row image in a change envelope, with their Spark types.
REPORT_FIELDS: list[tuple[str, str]] = [
    ("record_id", "bigint"),
    ("id", "int"),
    ("routeId", "int"),
    ("directionId", "string"),
    ("predictable", "int"),
    ("secsSinceReport", "int"),
    ("kph", "int"),
    ("heading", "int"),
    ("lat", "double"),
    ("lon", "double"),
    ("leadingVehicleId", "int"),
    ("event_time", "bigint"),
]
REPORT_COLUMNS = [name for name, _ in REPORT_FIELDS]

# Column order of the serving view: speed comes before the predictability flag.
SERVING_COLUMNS = [
    "record_id", "id", "routeId", "directionId", "kph", "predictable", "secsSinceReport",
    "heading", "lat", "lon", "leadingVehicleId", "event_time",
]

# Columns of the operational table, in table order.
STATUS_COLUMNS = REPORT_COLUMNS

# Landed records of the change topic: the columns of Spark's Kafka source.
CHANGE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEED_RESPONSE_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("poll_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STATUS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("routeId", T.IntegerType()),
    T.StructField("directionId", T.StringType()),
    T.StructField("predictable", T.BooleanType()),
    T.StructField("secsSinceReport", T.IntegerType()),
    T.StructField("kph", T.IntegerType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("leadingVehicleId", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
])

_SPARK_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
}
LAKE_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in REPORT_FIELDS])

# The default change topic and the database whose changes it carries.
DEFAULT_TOPIC = "dbserver1.demo.bus_status"
DEFAULT_DATABASES = ["demo"]
