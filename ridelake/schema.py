"""Column lists and schemas shared by every job.

A ride is eight positional text fields taken from one line, plus five text
calendar keys cut from the pickup time. Nothing is typed after the split:
marts group on the exact text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a ride line, in line order.
RAW_FIELDS: tuple[str, ...] = (
    "key",
    "fare_amount",
    "pickup_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
)

# Calendar keys derived from pickup_datetime, in column order.
CALENDAR_KEYS: tuple[str, ...] = (
    "pickup_year",
    "pickup_year_month",
    "pickup_date",
    "hour",
    "pickup_hour",
)

RIDE_COLUMNS: tuple[str, ...] = RAW_FIELDS + CALENDAR_KEYS

MONTH: tuple[str, ...] = ("pickup_year", "pickup_year_month")
HOUR: tuple[str, ...] = ("pickup_date", "pickup_hour")
ROUTE: tuple[str, ...] = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
PICKUP_LOCATION: tuple[str, ...] = ("pickup_longitude", "pickup_latitude")

METRIC_COLUMNS: tuple[str, ...] = ("total_ride", "average_fare_amount", "total_fare_amount")

DEFAULT_TOPIC = "transactions"
RIDE_TABLE = "TAXI_TRANSACTIONS"


def string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RIDE_SCHEMA = string_schema(RIDE_COLUMNS)

# Columns of a record read from a message topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

METRIC_FIELDS = [
    T.StructField("total_ride", T.LongType(), True),
    T.StructField("average_fare_amount", T.DoubleType(), True),
    T.StructField("total_fare_amount", T.DoubleType(), True),
]


def mart_schema(keys) -> T.StructType:
    """Schema of a mart grouped by ``keys``: text keys, then the three metrics."""
    return T.StructType([T.StructField(k, T.StringType(), True) for k in keys] + METRIC_FIELDS)


RANKING_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in MONTH + ROUTE]
    + [T.StructField("total_ride", T.LongType(), True), T.StructField("ride_rank", T.LongType(), True)]
)

# One row per expectation of a validation run.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("suite_id", T.LongType(), True),
        T.StructField("expectation_index", T.IntegerType(), True),
        T.StructField("expectation_type", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("success", T.BooleanType(), False),
        T.StructField("element_count", T.LongType(), True),
        T.StructField("unexpected_count", T.LongType(), True),
        T.StructField("unexpected_percent", T.DoubleType(), True),
        T.StructField("sample", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)
