"""The forecaster: lookback, features, labels, fleet models and per-device forecasts.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, plus ``as_of`` (the instant the forecast is made; the default is the
end of the recorded span of the bundled tables) and the lookback in days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.columns import cap_above, duration_text, rated_slope, regime
from cellscope.operators import features as FE
from cellscope.operators import models as M
from cellscope.operators.ingest import split_payloads
from cellscope.operators.sequence import reuse
from cellscope.operators.status import latest
from cellscope.schema import READING_COLUMNS
from cellscope.session import job_dir
from cellscope.sources import saved_models, tables

AS_OF = "2026-03-15 00:00:00"
DAYS = 7

COMPLETE = "Charging Complete"
TO_FULL = "Time to Full Charge"
TO_EMPTY = "Time to Full Discharge"
NO_PREDICTION = "No prediction available (insufficient data)"

SLOPE_STATS, FILL_MEANS = "slope_stats", "fill_means"

FORECAST_COLUMNS = [
    "device_id", "ts", "voltage", "soc", "temperature", "current_ma", "prediction_type", "predicted_seconds",
    "predicted_time",
]


def lookback(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    return FE.recent(tables.readings(spark, base), as_of, days)


# --- cleaning and features ------------------------------------------------------------------

def recent_readings(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """The last ``days`` of readings from ``as_of`` on, in the forecaster's five measured columns."""
    return lookback(spark, base, as_of, days)


def soc_jump_filter(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Lookback rows that survive the SoC jump filter, with time and SoC steps."""
    return FE.jump_filter(lookback(spark, base, as_of, days)).select(
        "device_id", "seq", "ts", "voltage", "soc", "temperature", "current_ma", "time_diff", "soc_diff"
    )


def jump_filter_rejects(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Lookback rows the jump filter drops, with the jump that dropped them."""
    return FE.jump_filter(lookback(spark, base, as_of, days), keep_rejects=True).select(
        "device_id", "seq", "ts", "soc", "previous_soc", "soc_diff"
    )


def reading_slopes(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Voltage and SoC change per second against the previous surviving row."""
    survivors = FE.jump_filter(lookback(spark, base, as_of, days))
    return FE.slopes_and_positions(survivors).select(
        "device_id", "seq", "ts", "time_diff", "voltage_slope", "raw_soc_slope"
    )


def _stages(spark, base, as_of, days):
    return FE.feature_stages(lookback(spark, base, as_of, days))


def smoothed_slope(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Trailing 300-row mean of the SoC slope per device."""
    return _stages(spark, base, as_of, days).select("device_id", "seq", "ts", "soc_slope")


def current_runs(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Run numbers of constant current and the time spent in each run so far."""
    return _stages(spark, base, as_of, days).select(
        "device_id", "seq", "ts", "current_ma", "current_change", "time_since_state_change"
    )


def features(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    return FE.add_labels(_stages(spark, base, as_of, days)).select(*FE.FEATURE_COLUMNS)


def feature_table(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """The full feature and label table of the lookback."""
    return features(spark, base, as_of, days)


def current_run_summary(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """One row per run of constant current: span, length, duration and SoC moved."""
    runs = FE.add_labels(_stages(spark, base, as_of, days))
    order = F.struct("ts", "seq")
    return runs.groupBy("device_id", "current_change").agg(
        F.max("current_ma").alias("current_ma"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.max_by("time_since_state_change", order).alias("duration_seconds"),
        (F.max_by("soc", order) - F.min_by("soc", order)).alias("soc_change"),
    )


# --- labels ---------------------------------------------------------------------------------

def time_to_full_labels(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Seconds to full charge implied by the smoothed slope, on charging rows."""
    return features(spark, base, as_of, days).filter(F.col("current_ma") > 0).select(
        "device_id", "seq", "ts", "soc", "soc_slope", "time_to_full"
    )


def time_to_zero_labels(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Seconds to empty implied by the smoothed slope, on discharging rows."""
    return features(spark, base, as_of, days).filter(F.col("current_ma") < 0).select(
        "device_id", "seq", "ts", "soc", "soc_slope", "time_to_zero"
    )


def training_rows(features_df: DataFrame) -> DataFrame:
    return FE.training_sets(features_df)


def training_sets(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Labelled rows for the charging and discharging models."""
    return training_rows(features(spark, base, as_of, days))


def slope_stats(training: DataFrame) -> DataFrame:
    return training.groupBy("device_id", "regime").agg(
        F.count(F.lit(1)).alias("n"), F.avg("soc_slope").alias("mean_slope")
    )


def regime_slope_stats(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per device and regime: labelled rows and their mean smoothed slope."""
    return slope_stats(training_sets(spark, base, as_of, days))


def label_counts(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per device and regime: labelled rows, negative labels and the label range."""
    return training_sets(spark, base, as_of, days).groupBy("device_id", "regime").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count(F.when(F.col("label") < 0, 1)).alias("negative"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
    )


def label_duration_text(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Labels formatted as hours and minutes."""
    return training_sets(spark, base, as_of, days).select(
        "device_id", "seq", "regime", "label", duration_text("label").alias("text")
    )


def rated_slope_baseline_metrics(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Error of the fixed rated-slope predictor against the labels, per regime."""
    scored = M.rated_slope_predictions(training_sets(spark, base, as_of, days))
    return M.regression_scores(scored).select("regime", "n", "mse", "r2")


def holdout_split(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Seeded ~80/20 train / hold-out assignment of every labelled row."""
    return M.holdout_split(training_sets(spark, base, as_of, days)).select("device_id", "seq", "regime", "is_test")


def imputed_training(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    means = M.feature_means(training)
    return M.impute(training, means), means


def imputed_features(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """The seven model features of every labelled row, NULLs filled with the regime mean."""
    imputed, _ = imputed_training(training_sets(spark, base, as_of, days))
    return imputed.select("device_id", "seq", "regime", "label", *FE.MODEL_FEATURES)


# --- models ---------------------------------------------------------------------------------

def model_key(spark: SparkSession, base: str, as_of, days: int, max_iter: int) -> str:
    """Names the fleet models of one state of the stored readings, lookback and number of trees."""
    return saved_models.key_of(tables.battery_readings(spark, base), as_of=str(as_of), days=days, max_iter=max_iter)


def split_training(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The imputed training rows with ``is_test``, and the means they were filled with.

    ``training`` should be stored: the means are taken from it first, and each reader of the result fills them in again.
    """
    means = reuse(M.feature_means(training))
    return M.holdout_split(M.impute(training, means)), means


def fit_models(
    training: DataFrame, *, key: str | None = None, refit: bool = True, regimes=tuple(M.REGIMES), **params
):
    """Fit the regime models on the split, imputed training rows.

    With a ``key`` the models are saved under it; without ``refit``, those already saved are loaded instead.
    Returns ``(models, split, means)``: a dict regime -> fitted model (absent when
    the regime has no rows), the imputed rows with ``is_test`` and the means they were filled with.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = training.sparkSession
    split, means = split_training(training)

    def fit(name):
        model = None if refit or not key else saved_models.find(spark, key, name)
        if model is None:
            model = M.fit_regime(split, name, **params)
            if model is not None and key:
                saved_models.save(model, spark, key, name)
        return name, model

    # The regimes' fits are independent Spark jobs; submitting them together
    # lets their small per-level stages share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=max(1, len(regimes))) as pool:
        fitted = list(pool.map(fit, regimes))
    models = {name: model for name, model in fitted if model is not None}
    return models, split, means


def _holdout_scores(spark: SparkSession, base: str, name: str, as_of, days, max_iter) -> DataFrame:
    training = reuse(training_sets(spark, base, as_of, days))
    models, split, _ = fit_models(
        training, key=model_key(spark, base, as_of, days, max_iter), regimes=(name,), max_iter=max_iter
    )
    if name not in models:
        return spark.createDataFrame([], "device_id bigint, seq bigint, label double, prediction double")
    holdout = split.filter((F.col("regime") == name) & F.col("is_test"))
    return M.predict(models[name], holdout).select("device_id", "seq", "label", "prediction")


def fit_charge_model(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS, max_iter: int = 100) -> DataFrame:
    """Fit and save the fleet charging model; its hold-out rows with predictions."""
    return _holdout_scores(spark, base, "charging", as_of, days, max_iter)


def fit_discharge_model(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS, max_iter: int = 100) -> DataFrame:
    """Fit and save the fleet discharging model; its hold-out rows with predictions."""
    return _holdout_scores(spark, base, "discharging", as_of, days, max_iter)


def metrics_table(spark: SparkSession, training: DataFrame, models: dict, split: DataFrame) -> DataFrame:
    """Exactly one row per regime: status and rounded hold-out MSE and R-squared."""
    scored = [
        M.predict(model, split.filter((F.col("regime") == name) & F.col("is_test")))
        .select("regime", "label", "prediction")
        for name, model in models.items()
    ]
    regimes = spark.createDataFrame([(r,) for r in M.REGIMES], "regime string")
    counts = split.groupBy("regime").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("is_test"), 1)).alias("_test")
    )
    out = regimes.join(counts, "regime", "left")
    if scored:
        union = scored[0]
        for s in scored[1:]:
            union = union.unionByName(s)
        out = out.join(M.regression_scores(union), "regime", "left")
    else:
        out = out.withColumns({"mse": F.lit(None).cast("double"), "r2": F.lit(None).cast("double")})
    status = (
        F.when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit("no data"))
        .when(F.col("_test") == 0, F.lit("no holdout"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "regime",
        status.alias("status"),
        F.when(status == "ok", F.round("mse", 2)).alias("mse"),
        F.when(status == "ok", F.round("r2", 2)).alias("r2"),
    )


def model_metrics(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS, max_iter: int = 100) -> DataFrame:
    """Hold-out MSE and R-squared of each regime's model, written as a table and read back."""
    training = reuse(training_sets(spark, base, as_of, days))
    models, split, _ = fit_models(training, max_iter=max_iter)
    path = job_dir(spark, "model_metrics")
    metrics_table(spark, training, models, split).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- latest state and forecast -----------------------------------------------------------------

def latest_feature_rows(latest_rows: DataFrame, stats: DataFrame) -> DataFrame:
    """The latest row per device prepared for prediction, with its regime's slope."""
    rate = rated_slope()
    rows = latest_rows.withColumn("soc", cap_above("soc", 100.0)).withColumns(
        {
            "regime": regime("current_ma"),
            "soc_distance_to_full": F.lit(100.0) - F.col("soc"),
            "soc_distance_to_zero": F.col("soc"),
            "time_diff": F.lit(1.0),
            "voltage_slope": F.lit(0.0),
            "time_since_state_change": F.lit(0.0),
        }
    )
    joined = rows.join(stats.select("device_id", "regime", "n", "mean_slope"), ["device_id", "regime"], "left")
    fallback = F.when(F.col("regime") == "charging", F.lit(rate)).otherwise(F.lit(-rate))
    slope = F.when(
        F.col("n") > 0,
        F.when((F.col("mean_slope") == 0) | F.col("mean_slope").isNull(), fallback).otherwise(F.col("mean_slope")),
    )
    return joined.withColumn("soc_slope", slope).select(
        "device_id", "seq", "ts", "voltage", "soc", "temperature", "current_ma", "regime", "soc_slope",
        "time_diff", "voltage_slope", "time_since_state_change", "soc_distance_to_full", "soc_distance_to_zero",
        F.coalesce(F.col("n"), F.lit(0)).alias("_n"),
    )


def _latest_features(spark, base, as_of, days) -> DataFrame:
    stats = slope_stats(training_sets(spark, base, as_of, days))
    latest_rows = latest(tables.readings(spark, base))
    return latest_feature_rows(latest_rows, stats)


def latest_features(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Each device's latest reading with capped SoC, distances, constants and regime slope."""
    return _latest_features(spark, base, as_of, days).drop("_n")


def complete_flag():
    return F.coalesce((F.col("soc") >= 98.0) & (F.abs(F.col("soc_slope")) < 0.001), F.lit(False))


def charging_complete(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Whether the latest state counts as fully charged (SoC >= 98 and a near-zero slope)."""
    return _latest_features(spark, base, as_of, days).select(
        "device_id", "soc", "soc_slope", complete_flag().alias("complete")
    )


def prediction_kind():
    has = F.col("_n") > 0
    return (
        F.when(complete_flag(), F.lit(COMPLETE))
        .when((F.col("current_ma") > 0) & has, F.lit(TO_FULL))
        .when((F.col("current_ma") < 0) & has, F.lit(TO_EMPTY))
        .otherwise(F.lit(NO_PREDICTION))
    )


def prediction_type(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Which forecast each device gets from its latest state."""
    return _latest_features(spark, base, as_of, days).select(
        "device_id", "soc", "current_ma", "soc_slope", prediction_kind().alias("prediction_type")
    )


def forecast_type_counts(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Devices per forecast type."""
    return prediction_type(spark, base, as_of, days).groupBy("prediction_type").agg(
        F.count(F.lit(1)).alias("devices")
    )


def predict_rows(latest_rows: DataFrame, stats: DataFrame, models: dict, means: DataFrame) -> DataFrame:
    """One forecast per latest row, from the regimes' slope statistics, models and fill means."""
    # One row per device, read by each kind of forecast below.
    rows = reuse(latest_feature_rows(latest_rows, stats).withColumn("prediction_type", prediction_kind()))
    # Report the reading as stored, not the filled features.
    stored = ["voltage", "soc", "temperature"]
    filled = M.impute(rows.withColumns({f"_own_{c}": F.col(c) for c in stored}), means)
    complete, none = F.col("prediction_type") == COMPLETE, F.col("prediction_type") == NO_PREDICTION
    parts = [filled.filter(complete | none).withColumn("prediction", F.when(complete, F.lit(0.0)))]
    for name, kind in (("charging", TO_FULL), ("discharging", TO_EMPTY)):
        if name in models:
            parts.append(M.predict(models[name], filled.filter(F.col("prediction_type") == kind)))
    columns = [F.col(f"_own_{c}").alias(c) if c in stored else F.col(c) for c in READING_COLUMNS]
    out = None
    for part in parts:
        part = part.select(*columns, "prediction_type", F.col("prediction").alias("predicted_seconds"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("predicted_time", duration_text("predicted_seconds"))


def forecast(
    spark: SparkSession,
    readings: DataFrame,
    *,
    as_of=AS_OF,
    days: int = DAYS,
    latest_rows: DataFrame | None = None,
    key: str | None = None,
    max_iter: int = 100,
    with_metrics: bool = False,
):
    """The forecaster end to end over a readings DataFrame.

    Features and labels from the lookback, two fleet models, and one forecast
    row per device from its latest row (of all of ``readings`` unless
    ``latest_rows`` is given).  Returns the forecast, plus the metrics table
    when ``with_metrics``.
    """
    feats = FE.feature_table(FE.recent(readings, as_of, days))
    training = reuse(FE.training_sets(feats))
    models, split, means = fit_models(training, key=key, max_iter=max_iter)
    stats = slope_stats(training)
    if key:
        # A later job may forecast with these and the saved models alone.
        saved_models.save_table(stats, key, SLOPE_STATS)
        saved_models.save_table(means, key, FILL_MEANS)
    rows = latest(readings) if latest_rows is None else latest_rows
    out = predict_rows(rows, stats, models, means).select(*FORECAST_COLUMNS)
    if with_metrics:
        return out, metrics_table(spark, training, models, split)
    return out


def forecast_battery(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS, max_iter: int = 100) -> DataFrame:
    """Each device's forecast; saves both models and writes the forecast and metrics tables."""
    out_dir = job_dir(spark, "forecast")
    result, metrics = forecast(
        spark, tables.readings(spark, base), as_of=as_of, days=days,
        key=model_key(spark, base, as_of, days, max_iter), max_iter=max_iter, with_metrics=True,
    )
    metrics.write.mode("overwrite").parquet(f"{out_dir}/model_metrics")
    result.write.mode("overwrite").parquet(f"{out_dir}/forecast")
    return spark.read.parquet(f"{out_dir}/forecast")


def forecast_from_saved(spark: SparkSession, rows: DataFrame, key: str) -> DataFrame | None:
    """Forecast each device's newest row with what an earlier run saved under ``key``; None if it saved nothing.

    Nothing is fitted, and other rows do not matter.
    """
    stats, means = (saved_models.find_table(spark, key, name) for name in (SLOPE_STATS, FILL_MEANS))
    if stats is None or means is None:
        return None
    found = {name: saved_models.find(spark, key, name) for name in M.REGIMES}
    return predict_rows(latest(rows), stats, {n: m for n, m in found.items() if m is not None}, means)


def forecast_uploads(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS, max_iter: int = 100) -> DataFrame:
    """Each device's newest upload with a forecast by the models that ``forecast_battery`` saved for the stored readings.

    ``forecast_battery`` runs first only if it has not run yet for these readings and settings.
    """
    key = model_key(spark, base, as_of, days, max_iter)
    uploads = split_payloads(tables.landing_payloads(spark, base))[0]
    result = forecast_from_saved(spark, uploads, key)
    if result is None:
        forecast_battery(spark, base, as_of, days, max_iter)
        result = forecast_from_saved(spark, uploads, key)
    return result


def score_training_rows(spark: SparkSession, base: str, as_of=AS_OF, days: int = DAYS, max_iter: int = 100) -> DataFrame:
    """Apply the saved fleet models to every labelled row, train and hold-out alike.

    Models are fitted only where none were saved for this input and these settings.
    """
    training, key = reuse(training_sets(spark, base, as_of, days)), model_key(spark, base, as_of, days, max_iter)
    models, split, _ = fit_models(training, key=key, refit=False, max_iter=max_iter)
    parts = [M.predict(model, split.filter(F.col("regime") == name)) for name, model in models.items()]
    if not parts:
        return spark.createDataFrame(
            [], "device_id bigint, seq bigint, regime string, is_test boolean, label double, prediction double"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("device_id", "seq", "regime", "is_test", "label", "prediction")


def backtest(
    spark: SparkSession,
    readings: DataFrame,
    first_day: str = "2026-03-02",
    last_day: str = "2026-03-15",
    days: int = DAYS,
    max_iter: int = 100,
    parallel: int = 4,
) -> DataFrame:
    """The forecaster over ``readings`` as of every UTC midnight from ``first_day`` to ``last_day``.

    Each run sees only the rows sampled before its ``as_of`` (the table as it
    stood then), has its own models and forecasts from each device's latest
    such row.  The runs are prepared and written ``parallel`` at a time from driver
    threads; the models of all runs are fitted together, so their number adds no
    passes.  Each run writes its forecast set under its ``as_of``.
    """
    import datetime as dt
    from concurrent.futures import ThreadPoolExecutor

    out = job_dir(spark, "forecast_backtest")
    start = dt.datetime.fromisoformat(first_day)
    stop = dt.datetime.fromisoformat(last_day)
    as_ofs = [start + dt.timedelta(days=k) for k in range((stop - start).days + 1)]
    model_name = "{:%Y%m%d} {}".format

    def prepare(as_of: dt.datetime):
        seen = readings.filter(F.col("ts") < FE.as_timestamp(as_of))
        training = reuse(FE.training_sets(FE.feature_table(FE.recent(seen, as_of, days))))
        split, means = split_training(training)
        named = split.withColumn("model", F.concat(F.lit(model_name(as_of, "")), F.col("regime")))
        return latest(seen), slope_stats(training), means, named

    def publish(as_of: dt.datetime, run) -> None:
        latest_rows, stats, means, _ = run
        own = {r: models[model_name(as_of, r)] for r in M.REGIMES if model_name(as_of, r) in models}
        result = predict_rows(latest_rows, stats, own, means).select(*FORECAST_COLUMNS)
        result.withColumn("as_of", FE.as_timestamp(as_of)).write.mode("overwrite").parquet(
            f"{out}/run={as_of:%Y%m%d}"
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        runs = list(pool.map(prepare, as_ofs))
        models = M.fit_each(reduce(DataFrame.unionByName, [run[-1] for run in runs]), "model", max_iter=max_iter)
        list(pool.map(publish, as_ofs, runs))
    return spark.read.parquet(out).select("as_of", *FORECAST_COLUMNS)


def forecast_backtest(spark: SparkSession, base: str, **settings) -> DataFrame:
    """The fleet's forecasts as of each midnight of the recorded span; ``backtest`` lists the settings."""
    return backtest(spark, tables.readings(spark, base), **settings)


# --- reference SQL (DuckDB or any engine with window frames), used by the tests --------------

RECENT_READINGS_SQL = """
SELECT device_id, seq, ts, voltage, soc, temperature, current_ma FROM battery_readings
WHERE ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00:00' - INTERVAL 7 DAY
"""

_STEPS_SQL = """
WITH lookback AS (
  SELECT device_id, seq, ts, voltage, CASE WHEN soc > 100 THEN 100.0 ELSE soc END AS soc, temperature, current_ma
  FROM battery_readings WHERE ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00:00' - INTERVAL 7 DAY
), steps AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w), 0) / 1e6 AS time_diff,
         lag(soc) OVER w AS previous_soc, abs(soc - lag(soc) OVER w) AS soc_diff
  FROM lookback WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)
)
"""

SOC_JUMP_FILTER_SQL = _STEPS_SQL + """
SELECT device_id, seq, ts, voltage, soc, temperature, current_ma, time_diff, soc_diff FROM steps
WHERE soc_diff <= 0.05 OR soc_diff IS NULL
"""

JUMP_FILTER_REJECTS_SQL = _STEPS_SQL + """
SELECT device_id, seq, ts, soc, previous_soc, soc_diff FROM steps WHERE soc_diff > 0.05
"""
