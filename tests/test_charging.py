"""Server charging flag: second-newest earlier row by time, with late rows and copies."""

import pandas as pd

from cellscope.operators.charging import charging_flag, rows_for_later_flags
from cellscope.sources import tables

from helpers import at

DDL = "device_id long, seq long, ts timestamp, voltage double"


def test_late_row_case(spark):
    rows = [(1, 10, 3.70), (2, 20, 3.80), (3, 30, 3.75), (4, 40, 3.85), (5, 5, 3.76), (6, 50, 3.82)]
    df = spark.createDataFrame([(1, s, at(t), v) for s, t, v in rows], DDL)
    got = [r.is_charging for r in charging_flag(df).orderBy("seq").collect()]
    assert got == [True, True, False, True, False, True]


def test_copies_count_separately(spark):
    # seq 2 arrives twice (an exact copy); for seq 3 both copies are earlier rows.
    rows = [(1, 10, 3.70), (2, 20, 3.90), (2, 20, 3.90), (3, 30, 3.95)]
    df = spark.createDataFrame([(1, s, at(t), v) for s, t, v in rows], DDL)
    got = sorted((r.seq, r.is_charging) for r in charging_flag(df).collect())
    # seq 2 sees only seq 1; seq 3's reference is the second copy (3.90): 0.05 is below by rounding.
    assert got == [(1, True), (2, True), (2, True), (3, 3.95 - 3.90 >= 0.05)]


def brute(pdf):
    out = []
    for _, g in pdf.groupby("device_id"):
        for r in g.itertuples():
            earlier = g[g.seq < r.seq].sort_values(["ts", "seq"], ascending=False)
            if len(earlier) < 2:
                flag = True
            else:
                ref = earlier.iloc[1].voltage
                flag = bool(r.voltage - ref >= 0.05) if pd.notna(r.voltage) and pd.notna(ref) else False
            out.append((r.device_id, r.seq, flag))
    return sorted(out)


def test_matches_brute_force_with_small_chunks(spark, small):
    df = tables.readings(spark, small).select("device_id", "seq", "ts", "voltage")
    got = sorted((r.device_id, r.seq, r.is_charging) for r in charging_flag(df, seq_chunk_size=300).collect())
    assert got == brute(df.toPandas())


def test_only_the_newest_rows_are_searched_for_copies(spark, capsys):
    rows = spark.range(3000).selectExpr("id % 2 as device_id", "id div 6 as seq", "timestamp_seconds(id div 6) as ts", "id div 6 / 100D as voltage")
    kept = rows_for_later_flags(rows)
    assert sorted((r.device_id, r.seq) for r in kept.collect()) == [(d, s) for d in (0, 1) for s in (498, 498, 499, 499)]
    capsys.readouterr()
    kept.explain()
    limits = [line for line in capsys.readouterr().out.splitlines() if "WindowGroupLimit" in line]
    assert "dense_rank" in limits[-1] and "Partial" in limits[-1]
