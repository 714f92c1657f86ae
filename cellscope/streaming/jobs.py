"""Streaming jobs over landing folders and the stored telemetry table.

Every job reads a folder of Parquet files as a stream with a declared
schema, keeps its progress in a checkpoint folder, and writes through a sink
that the checkpoint makes exactly-once (the file sink's commit log, or a
``foreachBatch`` that writes the output of its batch id once).  Restarting a
job with the same checkpoint resumes where it stopped: no row is lost or
written twice.  What is carried from batch to batch is a few rows per device, so no
watermark is needed and no row is dropped for being late.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cellscope import schema as S
from cellscope.operators import ingest as I
from cellscope.operators.status import latest, metric_series, status_level
from cellscope.sources import exports, store
from cellscope.sources.tables import apply_job_settings
from cellscope.streaming import resumed
from cellscope.streaming import state as _state
from cellscope.streaming.state import ALERT_STATE, alert_state_update

# Ship the state helpers with the query plan, so Python workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(_state)

FORECAST_TRIGGER = {"processingTime": "300 seconds"}
STATUS_TRIGGER = {"processingTime": "5 seconds"}


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet folder as a stream, oldest files first, with a declared schema."""
    apply_job_settings(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def _start_flagging(accepted: DataFrame, telemetry: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Flag accepted rows against those stored before them, and append them to the telemetry table."""

    def step(batch: DataFrame, kept: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        stored, keep = resumed.flag_batch(batch, kept)
        return store.with_date(stored).hint("rebalance", store.DATE), keep

    return resumed.start(_writer(accepted, checkpoint, trigger), step, telemetry, checkpoint, store.DATE)


def start_ingest(
    spark: SparkSession,
    landing: str,
    telemetry: str,
    quarantine: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Streaming ingest of a landing folder into the telemetry table and the quarantine.

    Two queries share the source: accepted rows get their charging flag and
    append to the telemetry table, partitioned by batch and date; rejected rows
    append to the quarantine.  Each has its own checkpoint under ``checkpoint``.
    """
    parsed = I.parse_payloads(read_stream(spark, landing, S.PAYLOADS, max_files))
    accepted = parsed.filter(F.col("reject_reason").isNull()).select(
        "device_id", "seq", "ts", "voltage", "soc", "temperature", "current_ma"
    )
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "device_id", "seq", "received_at", "body", "reject_reason"
    )
    q1 = _start_flagging(accepted, telemetry, f"{checkpoint}/telemetry", trigger)
    q2 = _writer(rejected, f"{checkpoint}/quarantine", trigger).format("parquet").option("path", quarantine).start()
    return [q1, q2]


def start_condition(
    spark: SparkSession, landing: str, output: str, checkpoint: str, *, trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Streaming conditioning of a raw sample folder into the conditioned table, partitioned by batch."""
    samples = read_stream(spark, landing, S.SENSOR, max_files)
    return resumed.start(_writer(samples, checkpoint, trigger), resumed.condition_batch, output, checkpoint)


def read_conditioned(spark: SparkSession, output: str) -> DataFrame:
    """The table that ``start_condition`` writes."""
    return spark.read.schema(S.CONDITIONED).parquet(output).select(*S.CONDITIONED.names)


def start_encode_ingest(
    spark: SparkSession, conditioned: str, telemetry: str, checkpoint: str, *, trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Second leg of the device-to-store path: encode conditioned rows, ingest and flag them."""
    rows = read_stream(spark, conditioned, S.CONDITIONED, max_files)
    uploads = exports.with_payload(rows, "body").select(
        "device_id", "seq", F.lit(None).cast("timestamp").alias("received_at"), "body"
    )
    return _start_flagging(I.split_payloads(uploads)[0], telemetry, checkpoint, trigger)


def start_low_battery_alerts(
    spark: SparkSession, landing: str, output: str, checkpoint: str, *, low: float = 20.0, trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Report each upload with which a device's charge level falls below ``low``, once.

    Uploads count in the order they arrive. Refused ones neither raise nor end an alert. Only device, number, time and level
    of the accepted ones are shuffled.
    """
    accepted = I.split_payloads(read_stream(spark, landing, S.PAYLOADS, max_files))[0]
    alerts = status_level(accepted, low).select("device_id", "seq", "ts", "level").groupBy("device_id").applyInPandasWithState(
        alert_state_update(low),
        outputStructType="device_id long, seq long, ts timestamp, level double, previous_level double",
        stateStructType=ALERT_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return _writer(alerts, checkpoint, trigger).format("parquet").option("path", output).start()


def start_live_feed(
    spark: SparkSession, telemetry: str, output: str, checkpoint: str, *, trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Publish each stored row once as a JSON message (one checkpoint per subscriber)."""
    rows = read_stream(spark, telemetry, S.TELEMETRY, max_files)
    messages = exports.records(rows, "message")
    return _writer(messages, checkpoint, trigger).format("parquet").option("path", output).start()


def start_metric_series(
    spark: SparkSession, telemetry: str, output: str, checkpoint: str, *, trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Chart series from existing files first, then new ones."""
    rows = read_stream(spark, telemetry, S.TELEMETRY, max_files)
    return _writer(metric_series(rows), checkpoint, trigger).format("parquet").option("path", output).start()


def start_latest_status(
    spark: SparkSession, telemetry: str, output: str, checkpoint: str, *, trigger: dict | None = STATUS_TRIGGER,
    max_files: int | None = None,
) -> StreamingQuery:
    """Each device's newest reading in update mode; every trigger's updates land under its batch id."""
    rows = read_stream(spark, telemetry, S.TELEMETRY, max_files).select(*S.READING_COLUMNS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _writer(latest(rows), checkpoint, trigger, mode="update").foreachBatch(publish).start()


def read_latest_status(spark: SparkSession, output: str) -> DataFrame:
    """The current latest-status table: each device's row from its most recent update."""
    updates = spark.read.parquet(output)
    newest = updates.groupBy("device_id").agg(F.max("batch_id").alias("batch_id"))
    return updates.join(newest, ["device_id", "batch_id"]).select(*S.READING_COLUMNS)


def start_forecast(
    spark: SparkSession, telemetry: str, output: str, checkpoint: str, *, forecaster, trigger: dict | None = FORECAST_TRIGGER,
    max_files: int | None = None,
) -> StreamingQuery:
    """Re-run ``forecaster(stored_rows)`` on everything stored whenever new rows arrived.

    The trigger fires only when new files arrived; each run replaces the
    published forecast (written under its batch id, then pointed to).
    """
    new_rows = read_stream(spark, telemetry, S.TELEMETRY, max_files)

    def publish(_batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.schema(S.TELEMETRY).parquet(telemetry).select(*S.READING_COLUMNS)
        forecaster(stored).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _writer(new_rows.select("device_id"), checkpoint, trigger).foreachBatch(publish).start()


def read_forecast(spark: SparkSession, output: str) -> DataFrame:
    """The published forecast: the output of the most recent completed trigger."""
    runs = spark.read.parquet(output)
    last = runs.agg(F.max("batch_id")).first()[0]
    return runs.filter(F.col("batch_id") == last).drop("batch_id")
