"""Ingest jobs: raw uploads to the stored telemetry table, quarantine and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import ingest as I
from cellscope.schema import INGESTED, TELEMETRY
from cellscope.session import job_dir
from cellscope.sources import exports, store, tables



def run_ingest(uploads: DataFrame, telemetry_path: str, quarantine_path: str, **kwargs) -> None:
    """Validate, normalise and flag uploads; append accepted rows and quarantine the rest."""
    stored, rejected = I.ingest(uploads, **kwargs)
    store.append(stored, telemetry_path)
    rejected.write.mode("append").parquet(quarantine_path)


def ingest_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Batch ingest of the landing table; returns the telemetry table it appended to."""
    out = job_dir(spark, "ingest")
    uploads = tables.landing_payloads(spark, base)
    run_ingest(uploads, f"{out}/telemetry", f"{out}/quarantine")
    return store.read(spark, f"{out}/telemetry", INGESTED).drop(store.DATE)


def ingest_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Uploads that ingest refuses, with the first reason that applies."""
    return I.split_payloads(tables.landing_payloads(spark, base))[1]


def ingest_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected uploads by reason: rows, devices and share of all uploads."""
    uploads = tables.landing_payloads(spark, base)
    total = uploads.agg(F.count(F.lit(1)).alias("_total"))
    rejected = I.split_payloads(uploads)[1]
    counts = rejected.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.countDistinct("device_id").alias("devices")
    )
    # ``total`` is a single row, so the broadcast is bounded.
    return counts.crossJoin(F.broadcast(total)).select(
        "reject_reason", "rejected_rows", "devices", (F.col("rejected_rows") / F.col("_total")).alias("share")
    )


def ingest_device_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per device: uploads, accepted, rejected, accepted sample-time range and last arrival."""
    parsed = I.parse_payloads(tables.landing_payloads(spark, base))
    ok = F.col("reject_reason").isNull()
    return parsed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.min(F.when(ok, F.col("ts"))).alias("first_ts"),
        F.max(F.when(ok, F.col("ts"))).alias("last_ts"),
        F.max("received_at").alias("last_received_at"),
    )


def body_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Top-level keys of JSON-object bodies with their JSON value types, by bodies and devices."""
    parsed = I.parse_payloads(tables.landing_payloads(spark, base)).filter(
        F.col("reject_reason").isNull() | F.col("reject_reason").isin(I.MISSING_FIELDS, I.INVALID_TS)
    )
    objects = parsed.select("device_id", F.call_function("try_parse_json", F.col("body")).alias("v"))
    pairs = objects.select("device_id", F.explode(F.call_function("try_variant_get", F.col("v"), F.lit("$"), F.lit("map<string,variant>")).alias("m")))
    kind = F.call_function("schema_of_variant", F.col("value"))
    json_type = (
        F.when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )
    return pairs.select("device_id", "key", json_type.alias("json_type")).groupBy("key", "json_type").agg(
        F.count(F.lit(1)).alias("bodies"), F.countDistinct("device_id").alias("devices")
    )


def payload_export(spark: SparkSession, base: str) -> DataFrame:
    """Stored readings in the device wire format; also written as text files."""
    return _export_once(spark, exports.payloads(tables.battery_readings(spark, base)), "payload", "payload_export")


def record_export(spark: SparkSession, base: str) -> DataFrame:
    """Stored readings as JSON records that keep NULL fields; also written as JSON lines."""
    return _export_once(spark, exports.records(tables.battery_readings(spark, base)), "record", "record_export")


def _export_once(spark: SparkSession, rows: DataFrame, text: str, name: str) -> DataFrame:
    """Render ``rows`` once: keep them as a table, then write their ``text`` column as gzipped lines."""
    out = job_dir(spark, name)
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    kept = spark.read.parquet(f"{out}/rows")
    kept.select(text).write.mode("overwrite").option("compression", "gzip").text(f"{out}/lines")
    return kept


def telemetry_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Append stored readings to a new date-partitioned table and read them back."""
    path = f"{job_dir(spark, 'telemetry')}/telemetry"
    store.append(tables.battery_readings(spark, base), path)
    return store.read(spark, path, TELEMETRY)


def payload_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Replay stored readings through the wire format and ingest; which values survive unchanged."""
    stored = tables.battery_readings(spark, base)
    uploads = exports.with_payload(stored, "body").select(
        "device_id", "seq", F.lit(None).cast("timestamp").alias("received_at"), "body",
        F.col("ts").alias("_ts0"), F.col("voltage").alias("_v0"), F.col("soc").alias("_s0"),
        F.col("temperature").alias("_t0"),
    )
    parsed = I.parse_payloads(uploads)
    same = (
        F.col("ts").eqNullSafe(F.col("_ts0"))
        & F.col("voltage").eqNullSafe(F.col("_v0"))
        & F.col("soc").eqNullSafe(F.col("_s0"))
        & F.col("temperature").eqNullSafe(F.col("_t0"))
    )
    return parsed.select(
        "device_id", "seq", F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("status"),
        "ts", "voltage", "soc", "temperature", same.alias("same"),
    )
