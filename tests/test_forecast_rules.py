"""The forecaster's rules, each on rows worked out by hand."""

import pytest

from cellscope.functions.columns import duration_text
from cellscope.operators.status import status_level, status_panel
from cellscope.plans import forecaster as fc

from helpers import READINGS_DDL, at, close

RATED = 0.5 / 2 * 100 / 3600  # percent per second

# Device, SoC, current, labelled rows and mean slope of its regime (None: no statistics); then slope, complete, type.
LATEST = [
    (1, 50.0, 500.0, (9, 0.002), 0.002, False, fc.TO_FULL),
    (2, 50.0, 500.0, (9, 0.0), RATED, False, fc.TO_FULL),
    (3, 50.0, -80.0, (9, None), -RATED, False, fc.TO_EMPTY),
    (4, 99.0, 500.0, None, None, False, fc.NO_PREDICTION),
    (5, 98.0, 500.0, (1, 0.0009), 0.0009, True, fc.COMPLETE),
    (6, 120.0, -10.0, (1, -0.0009), -0.0009, True, fc.COMPLETE),
    (7, 98.0, 500.0, (1, 0.001), 0.001, False, fc.TO_FULL),
    (8, 97.99, 500.0, (1, 0.0001), 0.0001, False, fc.TO_FULL),
    (9, 99.0, 0.0, (1, 0.0001), None, False, fc.NO_PREDICTION),
    (10, None, -5.0, (1, -0.0001), -0.0001, False, fc.TO_EMPTY),
    (11, 99.0, None, None, None, False, fc.NO_PREDICTION),
]


def test_slope_completeness_and_type(spark):
    rows = spark.createDataFrame([(d, 1, at(0), 3.9, soc, 20.0, ma) for d, soc, ma, *_ in LATEST], READINGS_DDL)
    stats = [(d, "discharging" if (ma or 0) < 0 else "charging", *own) for d, _, ma, own, *_ in LATEST if own]
    stats += [(4, "discharging", 7, -0.5)]  # of the other regime, so it does not count
    prepared = fc.latest_feature_rows(rows, spark.createDataFrame(stats, "device_id long, regime string, n long, mean_slope double"))
    got = {r.device_id: r for r in prepared.select("*", fc.complete_flag().alias("complete"), fc.prediction_kind().alias("kind")).collect()}
    for device, soc, _, _, slope, complete, kind in LATEST:
        row = got[device]
        assert close(row.soc_slope, slope) and (row.complete, row.kind) == (complete, kind), device
        assert (row.time_diff, row.voltage_slope, row.time_since_state_change) == (1.0, 0.0, 0.0)
        assert row.soc_distance_to_full == (None if soc is None else 100 - min(soc, 100))


def test_slope_statistics(spark):
    rows = [(1, "charging", 0.1), (1, "charging", 0.3), (1, "discharging", None), (2, "charging", 0.0)]
    got = fc.slope_stats(spark.createDataFrame(rows, "device_id long, regime string, soc_slope double")).collect()
    assert sorted((r.device_id, r.regime, r.n, r.mean_slope) for r in got) == [(1, "charging", 2, 0.2), (1, "discharging", 1, None), (2, "charging", 1, 0.0)]


@pytest.mark.parametrize("seconds,text", [(0.0, "0h 0m"), (59.9, "0h 0m"), (3660.0, "1h 1m"), (-60.0, "-1h 59m"), (360000.0, "100h 0m"), (None, None)])
def test_durations(spark, seconds, text):
    assert spark.createDataFrame([(seconds,)], "s double").select(duration_text("s")).first()[0] == text


def test_status_panel(spark):
    rows = [(1, 3.456, 19.999, 20.05, True), (2, 0.0, None, 0.0, None), (3, None, -5.0, None, False), (4, 4.2, 120.0, 1.0, True)]
    df = spark.createDataFrame(rows, "device_id long, voltage double, soc double, temperature double, is_charging boolean")
    got = {r[0]: tuple(r)[1:] for r in status_panel(status_level(df)).collect()}
    assert got[1][:4] == ("3.46", "20.00", "20.1", "N/A") and got[1][6:] == (True, True)
    assert got[2] == ("N/A", "N/A", "N/A", "N/A", 0.0, 0.0, True, False)
    assert got[3] == ("N/A", "-5.00", "N/A", "N/A", 0.0, 0.0, True, False)
    assert got[4][4:] == (100.0, 46.0, False, True)
