"""Sensor jobs: conditioning raw gauge and thermistor samples, and the device-to-store path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.columns import soc_from_voltage as soc_estimate
from cellscope.functions.columns import thermistor_celsius
from cellscope.operators import ingest as I
from cellscope.operators import sensors as SN
from cellscope.schema import CONDITIONED, INGESTED
from cellscope.session import job_dir
from cellscope.sources import exports, store, tables


def conditioned(spark: SparkSession, base: str) -> DataFrame:
    return SN.condition(tables.sensor_samples(spark, base))


def condition_sensor_samples(spark: SparkSession, base: str) -> DataFrame:
    """Conditioned readings, written as a table and read back."""
    path = job_dir(spark, "conditioned")
    conditioned(spark, base).select(*SN.CONDITIONED_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.schema(CONDITIONED).parquet(path)


def temperature_hold(spark: SparkSession, base: str) -> DataFrame:
    """Thermistor counts in degrees C, out-of-range readings held at the last plausible one."""
    return SN.with_temperature(tables.sensor_samples(spark, base)).select(
        "device_id", "seq", "temp_adc", "temp_c", "temperature", "held"
    )


def soc_from_voltage(spark: SparkSession, base: str) -> DataFrame:
    """Linear SoC estimate from cell voltage."""
    return tables.sensor_samples(spark, base).select(
        "device_id", "seq", "voltage", soc_estimate("voltage").alias("soc_estimate")
    )


def soc_repair(spark: SparkSession, base: str) -> DataFrame:
    """Gauge SoC with false zeros replaced by the voltage estimate, capped at 99."""
    return SN.repaired_soc(tables.sensor_samples(spark, base)).select(
        "device_id", "seq", "voltage", "raw_soc", "soc", "repaired"
    )


def gauge_faults(spark: SparkSession, base: str) -> DataFrame:
    """Implausible gauge readings against the previous repaired SoC."""
    return conditioned(spark, base).select("device_id", "seq", "raw_soc", "previous_soc", "gauge_fault")


def charging_latch(spark: SparkSession, base: str) -> DataFrame:
    """The firmware's hysteresis charging state."""
    return conditioned(spark, base).select("device_id", "seq", "voltage", "is_charging")


def gauge_fault_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per device: fault share, false zeros repaired and whether the gauge ever started."""
    return conditioned(spark, base).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("gauge_fault"), 1)).alias("fault_rows"),
        F.count(F.when(F.col("repaired"), 1)).alias("repaired_rows"),
        (F.count(F.when(F.col("gauge_fault"), 1)) / F.count(F.lit(1))).alias("fault_share"),
        F.max(F.col("gauge_ok")).alias("gauge_started"),
    )


def temperature_excursion_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per device: held thermistor readings and the extremes before holding."""
    temps = tables.sensor_samples(spark, base).withColumn("temp_c", thermistor_celsius("temp_adc"))
    held = ~F.col("temp_c").between(SN.TEMP_LO, SN.TEMP_HI)
    return temps.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(held, 1)).alias("held_rows"),
        (F.count(F.when(held, 1)) / F.count(F.lit(1))).alias("held_share"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
    )


def encode_and_ingest(conditioned_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode conditioned rows in the wire format and ingest them under their own key."""
    uploads = exports.with_payload(conditioned_rows, "body").select(
        "device_id", "seq", F.lit(None).cast("timestamp").alias("received_at"), "body"
    )
    return I.ingest(uploads)


def sensor_to_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Condition, encode, ingest and flag raw samples; returns the telemetry table written."""
    path = f"{job_dir(spark, 'sensor_telemetry')}/telemetry"
    stored, _ = encode_and_ingest(conditioned(spark, base))
    store.append(stored, path)
    return store.read(spark, path, INGESTED).drop(store.DATE)


# --- reference SQL (DuckDB or any engine with window frames), used by the tests --------------

SOC_FROM_VOLTAGE_SQL = """
SELECT device_id, seq, voltage,
       CASE WHEN voltage <= 3.0 THEN 0.0 WHEN voltage >= 4.2 THEN 100.0
            ELSE (voltage - 3.0) / (4.2 - 3.0) * 100 END AS soc_estimate
FROM sensor_samples
"""

SOC_REPAIR_SQL = """
SELECT device_id, seq, voltage, raw_soc,
       CASE WHEN NOT gauge_ok THEN 0.0
            ELSE least(CASE WHEN raw_soc = 0 AND voltage > 3.0 THEN
                             CASE WHEN voltage >= 4.2 THEN 100.0 ELSE (voltage - 3.0) / (4.2 - 3.0) * 100 END
                            ELSE raw_soc END, 99.0) END AS soc,
       gauge_ok AND raw_soc = 0 AND voltage > 3.0 AS repaired
FROM sensor_samples
"""

TEMPERATURE_EXCURSION_SQL = """
SELECT device_id, count(*) AS rows, count(*) FILTER (WHERE NOT (t BETWEEN 15 AND 35)) AS held_rows,
       count(*) FILTER (WHERE NOT (t BETWEEN 15 AND 35)) / count(*) AS held_share,
       min(t) AS min_temp_c, max(t) AS max_temp_c
FROM (SELECT device_id, (temp_adc * 3.3 / 4095 - 0.5) * 100 AS t FROM sensor_samples)
GROUP BY device_id
"""
