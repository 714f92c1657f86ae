"""Measured capacity by hand-worked steps, and ranks over many partitions."""

import random

from cellscope.operators.cells import complete
from cellscope.operators.status import battery_health, ranked
from cellscope.sources import tables

from helpers import READINGS_DDL, at, close


def test_capacity(spark):
    # Device 1 gains 0.04% in each 10 s at 288 mA: 0.8 mAh for every 0.04%, so 2000 mAh in all.
    rows = [(1, i, at(10 * i), 3.8, 50 + 0.04 * i, 20.0, 288.0) for i in range(41)]
    rows += [rows[5]] * 3  # copies
    rows += [(1, 50, at(413), 3.8, 51.63, 20.0, 360.0), (1, 51, at(420), 3.8, 60.0, 20.0, 360.0), (1, 52, at(425), 3.8, None, 20.0, 360.0)]
    rows += [(1, 53, at(430), 3.8, 60.0, 20.0, 360.0), (1, 54, at(440), 3.8, 60.04, 20.0, 0.0), (1, 55, at(450), 3.8, 60.04, 20.0, None)]
    # Device 2 discharges, with SoC above 100 at first; device 3 moves too little; device 4 has one reading.
    rows += [(2, i, at(12 * i), 3.8, 100.02 - 0.04 * i, 20.0, -300.0) for i in range(60)]
    rows += [(3, i, at(10 * i), 3.8, 50.0, 20.0, 100.0) for i in range(4)] + [(4, 1, at(0), None, None, None, None)]
    got = {r.device_id: r for r in battery_health(spark.createDataFrame(rows, READINGS_DDL).repartition(6), chunk_seconds=60).collect()}
    assert got[1].steps == 40 and close(got[1].moved_mah, 32.0) and got[1].moved_soc == 1.6
    assert close(got[1].capacity_mah, 2000.0) and close(got[1].battery_health, 100.0)
    assert got[2].steps == 59 and close(got[2].moved_mah, 59.0) and got[2].moved_soc == 2.34
    assert (got[3].steps, got[3].moved_soc, got[3].capacity_mah) == (3, 0.0, None)
    assert tuple(got[4]) == (4, 0, 0.0, 0.0, None, None)


def test_cycles_count_what_was_drawn_in_all(spark):
    # A cycle is 2000 mAh, here 24 A for 300 s. A pause of 301 s, charging, and copies add nothing.
    steps = [(0, None), (10, 500.0), (310, -24000.0), (611, -24000.0), (761, -24000.0), (800, 24000.0), (1100, None), (1250, -24000.0)]
    rows = [(1, i, at(t), 3.8, 50.0, 20.0, current) for i, (t, current) in enumerate(steps)]
    df = tables.with_placeholders(spark.createDataFrame(rows + [rows[2], rows[4]] * 2, READINGS_DDL))
    got = sorted({(r.seq, r.cycle_count) for r in complete(df, chunk_seconds=100).collect()})
    assert got == [(0, None), (1, 0), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (7, 2)]


def test_ranks(spark):
    values = [(random.Random(i).randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(values, "level int, device_id long").repartition(9)
    got = {r.device_id: r["rank"] for r in ranked(df, ["level", "device_id"]).collect()}
    assert got == {device: i + 1 for i, (_, device) in enumerate(sorted(values))}
    assert ranked(df.limit(0), ["level"]).count() == 0
