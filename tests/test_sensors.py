"""Firmware conditioning: a hand-derived case and a brute-force replay of the device loop."""

import pandas as pd
import pytest

from cellscope.operators.sensors import condition
from cellscope.sources import tables

from helpers import SENSOR_DDL, at, close


def test_hand_case(spark):
    rows = [(1, 3.60, 50.00, 806), (2, 3.61, 50.02, 807), (3, 3.72, 0.0, 1055), (4, 3.73, 60.03, 1054),
            (5, 3.60, 99.50, 930), (6, 2.90, 0.0, 0), (7, 4.25, 0.0, 4095)]
    df = spark.createDataFrame([(1, s, at(s), v, r, a, True) for s, v, r, a in rows], SENSOR_DDL)
    got = condition(df).orderBy("seq").collect()
    faults = [r.gauge_fault for r in got]
    assert faults == [True, False, True, False, True, True, True]
    assert [round(r.soc, 2) for r in got] == [50.0, 50.02, 60.0, 60.03, 99.0, 0.0, 99.0]
    assert [r.is_charging for r in got] == [False, False, True, True, False, False, True]
    assert close(got[0].temperature, 22.0) and close(got[1].temperature, 15.032967032967026)
    assert close(got[3].temperature, 34.93772893772893) and close(got[6].temperature, got[4].temperature)


def replay(pdf):
    out = {}
    for d, g in pdf.drop_duplicates().sort_values(["device_id", "seq"]).groupby("device_id"):
        last_soc, held, last_v, latch = 0.0, 22.0, None, None
        for r in g.itertuples():
            temp_c = (r.temp_adc * 3.3 / 4095 - 0.5) * 100
            if 15 <= temp_c <= 35:
                held = temp_c
            if not r.gauge_ok:
                soc, fault = 0.0, False
            else:
                false_zero = r.raw_soc == 0 and r.voltage > 3.0
                est = 0.0 if r.voltage <= 3.0 else 100.0 if r.voltage >= 4.2 else (r.voltage - 3.0) / 1.2 * 100
                soc = min(est if false_zero else r.raw_soc, 99.0)
                fault = r.raw_soc > 99 or abs(r.raw_soc - last_soc) > 0.05 or false_zero
            if last_v is None:
                latch = r.voltage >= 3.7
            elif r.voltage - last_v >= 0.05:
                latch = True
            elif r.voltage - last_v <= -0.05:
                latch = False
            out[(d, r.seq)] = (soc, held, bool(fault), latch)
            last_soc, last_v = soc, r.voltage
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_replay(spark, data_dir, folder):
    df = tables.sensor_samples(spark, f"{data_dir}/{folder}")
    got = condition(df, chunk_size=200).toPandas()
    exp = replay(df.toPandas())
    assert len(got) == df.count()
    for r in got.itertuples():
        soc, held, fault, latch = exp[(r.device_id, r.seq)]
        assert close(r.soc, soc) and close(r.temperature, held)
        assert r.gauge_fault == fault and r.is_charging == latch
    assert got["temperature"].between(15, 35).all()
    assert isinstance(got, pd.DataFrame)
