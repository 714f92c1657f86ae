"""Forecasts, saved models and latest states on made-up histories."""

import pytest
from pyspark.sql import functions as F
from cellscope.operators.charging import charging_flag, latest_charging_flag
from cellscope.operators.status import latest
from cellscope.plans import forecaster
from cellscope.sources import saved_models, tables

from helpers import READINGS_DDL, at


@pytest.fixture(scope="module")
def ramp(spark, tmp_path_factory):
    """A folder with one device that charges steadily and one that discharges; the latest readings lack values."""
    folder = tmp_path_factory.mktemp("ramp")
    rows = [(1, n, at(n), 3.7 + n / 5000, 40 + n / 100, 25.0, 500.0) for n in range(600)]
    rows += [(2, n, at(n), 4.1 - n / 5000, 90 - n / 100, 25.0, -500.0) for n in range(600)]
    rows += [(1, 600, at(600), None, 46.0, 25.0, 500.0), (2, 600, at(600), 3.9, None, 25.0, -500.0)]
    table = tables.with_placeholders(spark.createDataFrame(rows, READINGS_DDL))
    table.write.parquet(f"{folder}/battery_readings.parquet")
    return str(folder)


def test_forecast_reports_stored_readings(spark, ramp):
    one, two = forecaster.forecast_battery(spark, ramp, as_of="2026-03-02", max_iter=2).orderBy("device_id").collect()
    assert (one.voltage, one.soc, one.prediction_type) == (None, 46.0, forecaster.TO_FULL)
    assert (two.voltage, two.soc, two.prediction_type) == (3.9, None, forecaster.TO_EMPTY)
    assert one.predicted_seconds > 0 and two.predicted_seconds > 0


def test_model_beats_the_mean_and_leaves_no_cache(spark, ramp):
    scored = forecaster.fit_charge_model(spark, ramp, as_of="2026-03-02", max_iter=5)
    error, spread = scored.agg(F.avg((F.col("label") - F.col("prediction")) ** 2), F.var_pop("label")).first()
    assert error < spread
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_no_model_under_another_key(spark):
    assert saved_models.find(spark, "no such key", "charging") is None


def test_latest_takes_time_then_arrival(spark):
    rows = [(1, 5, at(9), 3.1), (1, 4, at(9), 3.2), (1, 9, at(1), 3.3), (2, 1, None, 3.4), (3, 2, at(0), None), (3, 1, at(-5), 3.5)]
    got = latest(spark.createDataFrame(rows, "device_id long, seq long, ts timestamp, voltage double")).collect()
    assert sorted((r.device_id, r.seq, r.voltage) for r in got) == [(1, 5, 3.1), (2, 1, 3.4), (3, 2, None)]


def test_latest_flag_equals_flag_of_latest_row(spark, small):
    readings = tables.readings(spark, small)
    want = latest(charging_flag(readings))
    got = latest_charging_flag(readings).select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect())
