"""Sessions and gaps over a hand-built device history that crosses many scan chunks.

The rows are made up for the test: one busy device sampled every 7 s for
three hours (so every session spans several 600 s chunks), with copies of
some readings, a missing current, a null SoC and a long silent pause, and a
second device with a single reading.
"""

import datetime as dt

import duckdb
import pandas as pd
import pytest

from cellscope.plans import status
from cellscope.schema import TELEMETRY
from test_reference_sql import normalise


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW battery_readings AS SELECT * FROM read_parquet('{base}/battery_readings.parquet/*.parquet')")
    return con.execute(sql).fetchdf()


def history():
    start = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows, seq = [], 0
    for k in range(1500):
        t = start + dt.timedelta(seconds=7 * k)
        if 600 <= k < 700:
            continue
        if k >= 700:
            t += dt.timedelta(hours=2)
        phase = (k // 400) % 3
        current = [450.0, -300.0, 0.0][phase]
        if k == 123:
            current = None
        soc = None if k == 401 else 50.0 + (k % 400) * 0.1 * (1 if phase == 0 else -1)
        seq += 1
        row = (1, seq, t, 3.7, soc, 25.0, current, None, None, None, None)
        rows.append(row)
        if k % 97 == 0:
            rows.append(row)
    rows.append((2, 1, start, 3.9, 80.0, 24.0, -100.0, None, None, None, None))
    return rows


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sessions")
    spark.createDataFrame(history(), TELEMETRY).coalesce(1).write.parquet(str(folder / "battery_readings.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "job,sql",
    [(status.charge_sessions, status.CHARGE_SESSIONS_SQL), (status.reading_gaps, status.READING_GAPS_SQL)],
    ids=["charge_sessions", "reading_gaps"],
)
def test_against_sql(spark, base, job, sql):
    got = job(spark, base).toPandas()
    exp = duck(base, sql)
    assert len(exp) > 0
    cols = list(got.columns)
    numeric = [c for c in cols if pd.api.types.is_numeric_dtype(got[c])]
    got[numeric] = got[numeric].astype(float)
    exp[numeric] = exp[numeric].astype(float)
    g, e = normalise(got, cols), normalise(exp, cols)
    assert g.to_dict("records") == e.to_dict("records")


def test_session_counts(spark, base):
    sessions = status.charge_sessions(spark, base).collect()
    device2 = [s for s in sessions if s.device_id == 2]
    assert len(device2) == 1 and device2[0].readings == 1 and device2[0].duration_seconds == 0
    assert sum(s.readings for s in sessions if s.device_id == 1) == sum(
        1 for k in range(1500) if not 600 <= k < 700 and (k // 400) % 3 != 2 and k != 123
    )
