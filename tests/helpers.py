"""Small row builders and comparisons shared by the tests."""

import datetime as dt
import math

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

READINGS_DDL = "device_id long, seq long, ts timestamp, voltage double, soc double, temperature double, current_ma double"
SENSOR_DDL = "device_id long, seq long, ts timestamp, voltage double, raw_soc double, temp_adc int, gauge_ok boolean"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
