"""Fitted models, and tables that belong to them, for later jobs to find by what they were fitted on.

Each saved model or table lies in a folder of its own under the shared checkpoint folder. A small
entry beside it names that folder, under a key made from the input files and the settings of
the fit. Entries are never replaced, so jobs may save at the same time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators.boosting import BoostedTrees
from cellscope.session import checkpoint_root, job_dir

ENTRY = "folder string, saved_at timestamp"


def key_of(table: DataFrame, **settings) -> str:
    """A key for fits on ``table``, as read from its files: it changes with any file and any setting."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    mark = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((tuple(mark), sorted(settings.items()))).encode()).hexdigest()


def _entries(spark: SparkSession, key: str, regime: str) -> str:
    return f"{checkpoint_root(spark)}/cellscope/boosted_models/{key}/{regime}"


def _publish(spark: SparkSession, key: str, name: str, folder: str) -> None:
    """Add the entry once the folder is complete, so that nothing half-written is found."""
    entry = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("saved_at"))
    entry.write.parquet(f"{_entries(spark, key, name)}/{uuid.uuid4().hex}")


def _newest(spark: SparkSession, key: str, name: str) -> str | None:
    try:
        saved = spark.read.schema(ENTRY).option("recursiveFileLookup", True).parquet(_entries(spark, key, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = saved.orderBy(F.desc("saved_at")).first()
    return row.folder if row else None


def save(model: BoostedTrees, spark: SparkSession, key: str, regime: str) -> None:
    """Save one regime's model under ``key``."""
    folder = job_dir(spark, "model")
    model.save(spark, folder)
    _publish(spark, key, regime, folder)


def find(spark: SparkSession, key: str, regime: str) -> BoostedTrees | None:
    """The newest model saved under ``key`` for ``regime``, or None."""
    folder = _newest(spark, key, regime)
    return BoostedTrees.load(spark, folder) if folder else None


def save_table(table: DataFrame, key: str, name: str) -> None:
    """Save a table that belongs to the models of ``key``."""
    spark = table.sparkSession
    folder = job_dir(spark, "model_table")
    table.write.parquet(folder)
    _publish(spark, key, name, folder)


def find_table(spark: SparkSession, key: str, name: str) -> DataFrame | None:
    """The newest table saved under ``key`` and ``name``, or None."""
    folder = _newest(spark, key, name)
    return spark.read.parquet(folder) if folder else None
