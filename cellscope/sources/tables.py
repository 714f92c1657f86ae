"""Reading the fleet's Parquet tables with declared schemas.

Every reader takes the folder that holds the tables as an argument and
declares the schema, so scans never infer types and filters and column
selections reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope import schema as S


# Session settings every job relies on: times are read, bucketed and printed in
# UTC, and a JSON key written twice keeps its last value.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_job_settings(spark: SparkSession) -> None:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def _read(spark: SparkSession, base: str, name: str, declared) -> DataFrame:
    apply_job_settings(spark)
    return spark.read.schema(declared).parquet(f"{base.rstrip('/')}/{name}.parquet")


def battery_readings(spark: SparkSession, base: str) -> DataFrame:
    """The stored telemetry time series (all columns)."""
    return _read(spark, base, "battery_readings", S.TELEMETRY)


def readings(spark: SparkSession, base: str) -> DataFrame:
    """The stored series in the forecaster's shape: key, order and measured columns."""
    return battery_readings(spark, base).select(*S.READING_COLUMNS)


def cycler_readings(spark: SparkSession, base: str) -> DataFrame:
    """Cells on endurance cyclers, logged until they are full or empty."""
    return _read(spark, base, "cycler_readings", S.READINGS)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's cores when the scan yields fewer splits.

    CPU-heavy row work (parsing JSON bodies) then uses every core even when
    the input is a few large files; a scan that already has enough splits is
    left alone, so at scale this costs nothing.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def landing_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Raw uploads, one JSON text per request (spread over the cores for parsing)."""
    return spread(_read(spark, base, "landing_payloads", S.PAYLOADS))


def sensor_samples(spark: SparkSession, base: str) -> DataFrame:
    """Raw gauge and thermistor readings before conditioning."""
    return _read(spark, base, "sensor_samples", S.SENSOR)


def legacy_readings(spark: SparkSession, base: str) -> DataFrame:
    """The older five-column store with text timestamps."""
    return _read(spark, base, "legacy_readings", S.LEGACY)


def with_placeholders(df: DataFrame) -> DataFrame:
    """Add the four always-null placeholder columns of the telemetry schema."""
    return df.withColumns(
        {
            "charging_current": F.lit(None).cast("double"),
            "discharging_current": F.lit(None).cast("double"),
            "battery_health": F.lit(None).cast("double"),
            "cycle_count": F.lit(None).cast("int"),
        }
    )
