"""Declared schemas for every table the library reads or writes.

Schemas are always declared, never inferred: the stored telemetry table,
the raw upload landing table, raw gauge samples and the older five-column
store each have a fixed shape.
"""

from pyspark.sql import types as T

DEVICE = "device_id"
BATCH = "batch_id"  # the partition column of tables that streams write batch by batch

TELEMETRY = T.StructType(
    [
        T.StructField("device_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("voltage", T.DoubleType(), True),
        T.StructField("soc", T.DoubleType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("current_ma", T.DoubleType(), True),
        T.StructField("charging_current", T.DoubleType(), True),
        T.StructField("discharging_current", T.DoubleType(), True),
        T.StructField("battery_health", T.DoubleType(), True),
        T.StructField("cycle_count", T.IntegerType(), True),
    ]
)

# The stored table as ingest writes it: the telemetry columns plus the
# server's charging indicator, in the order the store keeps them.
INGESTED = T.StructType(
    [
        T.StructField("device_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("voltage", T.DoubleType(), True),
        T.StructField("soc", T.DoubleType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("current_ma", T.DoubleType(), True),
        T.StructField("charging_current", T.DoubleType(), True),
        T.StructField("discharging_current", T.DoubleType(), True),
        T.StructField("is_charging", T.BooleanType(), True),
        T.StructField("battery_health", T.DoubleType(), True),
        T.StructField("cycle_count", T.IntegerType(), True),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("device_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

SENSOR = T.StructType(
    [
        T.StructField("device_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("voltage", T.DoubleType(), False),
        T.StructField("raw_soc", T.DoubleType(), False),
        T.StructField("temp_adc", T.IntegerType(), False),
        T.StructField("gauge_ok", T.BooleanType(), False),
    ]
)

LEGACY = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("device_id", T.LongType(), False),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("voltage", T.DoubleType(), True),
        T.StructField("soc", T.DoubleType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("current", T.DoubleType(), True),
    ]
)

CONDITIONED = T.StructType(
    [
        T.StructField("device_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("voltage", T.DoubleType(), True),
        T.StructField("soc", T.DoubleType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("gauge_fault", T.BooleanType(), True),
        T.StructField("is_charging", T.BooleanType(), True),
    ]
)

# The forecaster's five measured columns, keyed by device and arrival order.
READING_COLUMNS = ["device_id", "seq", "ts", "voltage", "soc", "temperature", "current_ma"]
READINGS = T.StructType([TELEMETRY[c] for c in READING_COLUMNS])
PLACEHOLDERS = ["charging_current", "discharging_current", "battery_health", "cycle_count"]

# One history of all sources: which one a reading came from, and how many rows told of it.
UNIFIED = T.StructType(
    [
        T.StructField("device_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("voltage", T.DoubleType(), True),
        T.StructField("soc", T.DoubleType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("current_ma", T.DoubleType(), True),
        T.StructField("copies", T.LongType(), True),
    ]
)
