"""Micro-batches that go on from where the one before them stopped.

Each batch is computed by the same chunked scans as a batch job, so no task holds all rows of a device. What later
batches need from earlier ones is a few rows per device. They are kept in a small table under the
stream's checkpoint folder, one version per batch, and the next batch reads them along with its own rows.

Streams must deliver each device's rows in rising ``seq`` across batches; copies of a device's last row may come later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellscope import schema as S
from cellscope.operators import ingest, sensors
from cellscope.operators.charging import charging_flag, rows_for_later_flags
from cellscope.operators.sequence import DEVICE, reuse

Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def flag_batch(accepted: DataFrame, kept: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Stored rows with the server's charging flag, and the rows that later flags may refer to."""
    rows = reuse(accepted).withColumn("_new", F.lit(True))
    if kept is not None:
        rows = rows.unionByName(kept, allowMissingColumns=True)
    return ingest.as_stored(charging_flag(rows).filter("_new")), rows_for_later_flags(rows)


def condition_batch(samples: DataFrame, kept: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Conditioned samples, and each device's last two with what was known at them.

    The last but one is kept for copies of the last, which are compared with it.
    """
    rows = samples.withColumn("_new", F.lit(True))
    if kept is not None:
        rows = rows.unionByName(kept, allowMissingColumns=True)
    done = reuse(sensors.condition(rows))
    newest = Window.partitionBy(DEVICE).orderBy(F.desc("seq"))
    last = (
        done.select(*S.SENSOR.names, F.col("temperature").alias("known_temperature"), F.col("is_charging").alias("known_charging"))
        # Spark keeps a few rows per device and task before it shuffles them; only those are searched for copies.
        .withColumn("_rank", F.dense_rank().over(newest))
        .filter(F.col("_rank") <= 2)
        .drop("_rank")
        .dropDuplicates([DEVICE, "seq"])
    )
    return done.filter("_new").select(*sensors.CONDITIONED_COLUMNS), last


def _folder(spark: SparkSession, path: str):
    """A folder and its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _write_once(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` unless an earlier attempt at the same batch has finished doing so."""
    done, files = _folder(df.sparkSession, f"{path}/_SUCCESS")
    if not files.exists(done):
        df.write.mode("overwrite").partitionBy(*partitions).parquet(path)


def start(writer, step: Step, output: str, checkpoint: str, *partitions: str) -> StreamingQuery:
    """Run ``step`` on every micro-batch of ``writer``'s stream; its rows land in ``output`` under their batch id.

    ``step`` takes the new rows and those kept by the batch before (None at first), and returns the results and the
    rows to keep. A batch that is repeated after a failure writes only what is missing, so readers of ``output``
    get every row once. Kept rows are removed two batches later, if this run wrote them.
    """
    written: list[str] = []

    def publish(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        kept = spark.read.parquet(f"{checkpoint}/kept/{number - 1}") if number else None
        results, keep = step(batch, kept)
        _write_once(keep, f"{checkpoint}/kept/{number}")
        _write_once(results, f"{output}/{S.BATCH}={number}", *partitions)
        written.append(f"{checkpoint}/kept/{number}")
        if len(written) > 2:
            old, files = _folder(spark, written.pop(0))
            files.delete(old, True)

    return writer.foreachBatch(publish).start()
