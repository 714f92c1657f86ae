"""Jobs over the older five-column store: conforming, backfill and the forecaster on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import features as FE
from cellscope.operators.legacy import conform_readings, parse_legacy_time
from cellscope.plans.forecaster import AS_OF, DAYS, forecast
from cellscope.schema import TELEMETRY
from cellscope.session import job_dir
from cellscope.sources import saved_models, store, tables


def conform_legacy_readings(spark: SparkSession, base: str) -> DataFrame:
    """The old store in the telemetry schema's reading columns; unreadable times give NULL ts."""
    return conform_readings(tables.legacy_readings(spark, base))


def backfill_legacy_readings(spark: SparkSession, base: str) -> DataFrame:
    """Append readable legacy rows to a date-partitioned telemetry table; quarantine the rest."""
    out = job_dir(spark, "backfill")
    raw = tables.legacy_readings(spark, base)
    good = tables.with_placeholders(conform_readings(raw).filter(F.col("ts").isNotNull()))
    store.append(good, f"{out}/telemetry")
    unreadable = raw.filter(parse_legacy_time("timestamp").isNull()).select("row_id", "device_id", "timestamp")
    unreadable.write.mode("append").parquet(f"{out}/quarantine")
    return store.read(spark, f"{out}/telemetry", TELEMETRY)


def legacy_readings_conformed(spark: SparkSession, base: str) -> DataFrame:
    return conform_legacy_readings(spark, base).filter(F.col("ts").isNotNull())


def legacy_feature_table(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """The forecaster's feature and label table computed from the old store."""
    return FE.feature_table(FE.recent(legacy_readings_conformed(spark, base), as_of, days))


def forecast_legacy_store(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS, max_iter: int = 100) -> DataFrame:
    """The forecaster run on the old store; writes the forecast and its model metrics."""
    out = job_dir(spark, "legacy_forecast")
    result, metrics = forecast(
        spark, legacy_readings_conformed(spark, base), as_of=as_of, days=days, max_iter=max_iter,
        key=saved_models.key_of(tables.legacy_readings(spark, base), as_of=str(as_of), days=days, max_iter=max_iter),
        with_metrics=True,
    )
    metrics.write.mode("overwrite").parquet(f"{out}/model_metrics")
    result.write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


# --- reference SQL (DuckDB), used by the tests ---------------------------------------------------

CONFORM_LEGACY_SQL = """
SELECT device_id, row_id AS seq,
       CASE WHEN regexp_full_match(trim(timestamp),
                 '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?')
            THEN try_cast(trim(timestamp) AS TIMESTAMPTZ) END AS ts,
       voltage, soc, temperature, current AS current_ma
FROM legacy_readings
"""
