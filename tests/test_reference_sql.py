"""Queries against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime

import duckdb
import numpy as np
import pandas as pd
import pytest

from cellscope.plans import forecaster, legacy, sensors, status

CASES = [
    ("latest_reading", status.latest_reading, status.LATEST_READING_SQL),
    ("history", status.history, status.HISTORY_SQL),
    ("latest_two", status.latest_two, status.LATEST_TWO_SQL),
    ("late_arrivals", status.late_arrivals, status.LATE_ARRIVALS_SQL),
    ("metric_series", status.metric_series, status.METRIC_SERIES_SQL),
    ("duplicate_readings_report", status.duplicate_readings_report, status.DUPLICATE_READINGS_SQL),
    ("device_daily_rollup", status.device_daily_rollup, status.DAILY_ROLLUP_SQL),
    ("reading_gaps", status.reading_gaps, status.READING_GAPS_SQL),
    ("charge_sessions", status.charge_sessions, status.CHARGE_SESSIONS_SQL),
    ("battery_health", status.battery_health, status.BATTERY_HEALTH_SQL),
    ("complete_telemetry", status.complete_telemetry, status.COMPLETE_TELEMETRY_SQL),
    ("voltage_soc_curve", status.voltage_soc_curve, status.VOLTAGE_SOC_CURVE_SQL),
    ("chart_history", status.chart_history, status.CHART_HISTORY_SQL),
    ("recent_readings", forecaster.recent_readings, forecaster.RECENT_READINGS_SQL),
    ("soc_jump_filter", forecaster.soc_jump_filter, forecaster.SOC_JUMP_FILTER_SQL),
    ("jump_filter_rejects", forecaster.jump_filter_rejects, forecaster.JUMP_FILTER_REJECTS_SQL),
    ("soc_from_voltage", sensors.soc_from_voltage, sensors.SOC_FROM_VOLTAGE_SQL),
    ("soc_repair", sensors.soc_repair, sensors.SOC_REPAIR_SQL),
    ("temperature_excursion_summary", sensors.temperature_excursion_summary, sensors.TEMPERATURE_EXCURSION_SQL),
    ("conform_legacy_readings", legacy.conform_legacy_readings, legacy.CONFORM_LEGACY_SQL),
]
TABLES = ["battery_readings", "sensor_samples", "legacy_readings", "landing_payloads"]


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def normalise(df, cols):
    df = df[cols].copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = pd.to_datetime(df[c])
            df[c] = (s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s).astype("datetime64[us]")
        elif df[c].map(lambda x: isinstance(x, datetime.date)).any():
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].astype(float).round(9)
    return df.sort_values(cols, na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, data_dir, folder, name, job, sql):
    base = f"{data_dir}/{folder}"
    got = job(spark, base).toPandas()
    exp = duck(base, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(exp.columns)
    g, e = normalise(got, cols), normalise(exp, cols)
    assert len(g) == len(e)
    for c in cols:
        if pd.api.types.is_float_dtype(g[c]):
            np.testing.assert_allclose(g[c].to_numpy(float), e[c].to_numpy(float), rtol=1e-9, atol=1e-9)
        else:
            assert (g[c].astype(object).where(g[c].notna(), None).tolist()
                    == e[c].astype(object).where(e[c].notna(), None).tolist()), c
