"""One history of all readings, whichever way they came in."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators.ingest import split_payloads
from cellscope.operators.legacy import conform_readings
from cellscope.schema import READING_COLUMNS, UNIFIED
from cellscope.session import checkpoint_root
from cellscope.sources import store, tables

# A reading is taken from the first of these that has it.
SOURCES = ["stored", "uploaded", "legacy"]


def merge_readings(tables_by_source: dict[str, DataFrame]) -> DataFrame:
    """One row per device and UTC second, from the preferred source and there from the lowest ``seq``.

    A device samples less than once a second, so its rows within a second are one reading. Values are never mixed: nulls of
    the chosen row stay null. ``copies`` counts all input rows of the reading. The choice is a single aggregation that
    Spark combines before its shuffle, so a busy device does not gather in one task.
    """
    values = [c for c in READING_COLUMNS if c not in ("device_id", "ts")]
    rows = None
    for rank, source in enumerate(SOURCES):
        if source not in tables_by_source:
            continue
        part = tables_by_source[source].filter(F.col("ts").isNotNull()).select(
            "device_id",
            F.date_trunc("second", "ts").alias("ts"),
            F.struct(F.lit(rank).alias("rank"), *values).alias("_row"),
        )
        rows = part if rows is None else rows.unionByName(part)
    merged = rows.groupBy("device_id", "ts").agg(F.min("_row").alias("_row"), F.count(F.lit(1)).alias("copies"))
    source = F.element_at(F.array(*[F.lit(s) for s in SOURCES]), F.col("_row.rank") + 1)
    return merged.select("device_id", "ts", source.alias("source"), *[F.col(f"_row.{c}") for c in values], "copies")


def history_path(spark: SparkSession, base: str) -> str:
    """Where the history of the tables in ``base`` is kept: the same place for every run."""
    return f"{checkpoint_root(spark)}/cellscope/unified_history/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:32]}"


def unified_history(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge the stored table, the raw uploads and the old store, and write the history by UTC date.

    Running it again replaces the dates it writes, so rows are neither doubled nor changed.
    """
    path = path or history_path(spark, base)
    merged = merge_readings({
        "stored": tables.readings(spark, base),
        "uploaded": split_payloads(tables.landing_payloads(spark, base))[0],
        "legacy": conform_readings(tables.legacy_readings(spark, base)),
    })
    store.replace_dates(merged, path)
    return store.read_current(spark, path, UNIFIED).drop(store.DATE)
