"""The stored telemetry table: a Parquet table partitioned by the UTC date of ``ts``.

Appends never de-duplicate or upsert: appending the same rows twice stores
them twice, as the store always has.  Reads declare the schema, so the
``date`` partition column and every measured column have fixed types, and a
``ts`` filter can be paired with a ``date`` filter for partition pruning.

A *replaceable* table is for jobs that may run again. Each run writes whole dates into a
folder of its own and then one entry per date that names it; readers take each date from its
newest entry. So a second run replaces dates instead of doubling them, a run that dies leaves
no trace, and nothing is deleted under a running reader.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE = "date"


def with_date(df: DataFrame) -> DataFrame:
    """Add the partition column: the UTC calendar date of ``ts`` (the session runs in UTC)."""
    return df.withColumn(DATE, F.to_date("ts"))


def append(df: DataFrame, path: str) -> None:
    """Append rows to the date-partitioned table at ``path`` (created on first use).

    Rows are gathered by date first, so a task does not write a small file for every
    date it holds; Spark splits the large dates over several tasks.
    """
    out = df if DATE in df.columns else with_date(df)
    out.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """Scan the table with its declared schema (plus ``date``), whole or a column subset."""
    declared = T.StructType([*schema.fields, T.StructField(DATE, T.DateType(), True)])
    df = spark.read.schema(declared).parquet(path)
    return df.select(*(columns or declared.names))


ENTRY = T.StructType().add(DATE, T.DateType()).add("run", T.StringType()).add("written_at", T.TimestampType())


def replace_dates(df: DataFrame, path: str) -> None:
    """Write ``df`` to the replaceable table at ``path``; its dates take the place of what the table held for them."""
    spark, run = df.sparkSession, uuid.uuid4().hex
    out = df if DATE in df.columns else with_date(df)
    folder = f"{path}/rows/run={run}"
    out.hint("rebalance", DATE).write.partitionBy(DATE).parquet(folder)
    schema = T.StructType([f for f in out.schema if f.name != DATE]).add(DATE, T.DateType())
    dates = spark.read.schema(schema).parquet(folder).select(DATE).distinct()
    entries = dates.select(DATE, F.lit(run).alias("run"), F.current_timestamp().alias("written_at"))
    entries.coalesce(1).write.parquet(f"{path}/entries/{run}")


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The replaceable table as it stands: each date's rows from the run that wrote it last."""
    declared = T.StructType([*schema.fields]).add("run", T.StringType()).add(DATE, T.DateType())
    try:
        entries = spark.read.schema(ENTRY).option("recursiveFileLookup", True).parquet(f"{path}/entries")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], declared).drop("run")
    newest = entries.groupBy(DATE).agg(F.max_by("run", F.struct("written_at", "run")).alias("run"))
    rows = spark.read.schema(declared).option("basePath", f"{path}/rows").parquet(f"{path}/rows")
    # One small row per date; the join on partition columns lets Spark skip the folders of earlier runs. Null dates match too.
    same = rows["run"].eqNullSafe(newest["run"]) & rows[DATE].eqNullSafe(newest[DATE])
    return rows.join(F.broadcast(newest), same, "left_semi").drop("run")
