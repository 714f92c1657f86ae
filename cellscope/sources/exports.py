"""Wire and record exports of stored readings.

``payloads`` renders the device's own message format: ISO time to the
second in UTC, voltage and SoC with 2 decimals and temperature with 1, each
correctly rounded from the stored double; NULL is written as ``null``.
``records`` renders full stored rows as JSON objects that keep NULL fields,
with the time in UTC ISO-8601 with milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.columns import with_fixed_text

RECORD_KEYS = [
    "device_id", "seq", "timestamp", "voltage", "soc", "temperature", "current_ma", "charging_current",
    "discharging_current", "battery_health", "cycle_count",
]


def _num(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("null"))


def with_payload(df: DataFrame, name: str = "payload") -> DataFrame:
    """Add the device message for each reading, exactly as the firmware prints it."""
    texts = with_fixed_text(df, {"_vt": ("voltage", 2), "_st": ("soc", 2), "_tt": ("temperature", 1)})
    ts = F.when(F.col("ts").isNotNull(), F.concat(F.lit('"'), F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit('"')))
    message = F.concat(
        F.lit('{"timestamp":'), F.coalesce(ts, F.lit("null")),
        F.lit(',"voltage":'), _num("_vt"),
        F.lit(',"soc":'), _num("_st"),
        F.lit(',"temperature":'), _num("_tt"),
        F.lit("}"),
    )
    return texts.withColumn(name, message).drop("_vt", "_st", "_tt")


def payloads(df: DataFrame) -> DataFrame:
    """``device_id, seq, payload``: one wire-format line per reading."""
    return with_payload(df).select("device_id", "seq", "payload")


def records(df: DataFrame, name: str = "record") -> DataFrame:
    """``device_id, seq, record``: stored rows as JSON objects that keep NULL fields."""
    fields = [
        F.col(c) if c != "timestamp" else F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("timestamp")
        for c in RECORD_KEYS
    ]
    return df.select(
        "device_id", "seq", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias(name)
    )
