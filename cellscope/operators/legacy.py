"""Conforming the older five-column store (text timestamps) to the telemetry schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted text times: date, a space or T, time with optional fraction (up to
# 6 digits), then an optional Z or +HH:MM / -HH:MM offset; no offset is UTC.
LEGACY_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def parse_legacy_time(text) -> F.Column:
    """The instant a legacy text timestamp names, or NULL when it is not one."""
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\x0b\f\r"))
    return F.when(t.rlike(LEGACY_TIME), t.try_cast("timestamp"))


def conform_readings(df: DataFrame) -> DataFrame:
    """Five-column rows in the forecaster's shape: ``seq = row_id``, parsed ``ts``, values unchanged."""
    return df.select(
        "device_id",
        F.col("row_id").alias("seq"),
        parse_legacy_time("timestamp").alias("ts"),
        "voltage",
        "soc",
        "temperature",
        F.col("current").alias("current_ma"),
    )
