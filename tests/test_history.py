"""The unified history: which row stands for a reading, and that runs may be repeated."""

import datetime as dt

from pyspark.sql import functions as F

from cellscope.plans import history
from cellscope.schema import UNIFIED
from cellscope.sources import store

from helpers import READINGS_DDL, at


def rows(spark, *values):
    return spark.createDataFrame([(*v, None, None) for v in values], READINGS_DDL)


def test_choice_and_copies(spark):
    sources = {
        "stored": rows(spark, (1, 5, at(10), 3.7, 50.0), (1, 4, at(10.9), None, 51.0), (1, 4, at(10.9), None, 51.0)),
        "uploaded": rows(spark, (1, 1, at(10.5), 3.9, 52.0), (1, 8, at(11), 3.8, 53.0), (1, 7, at(11.2), 3.6, None)),
        "legacy": rows(spark, (1, 2, at(11), 3.5, 54.0), (2, 3, at(11), 3.4, 55.0), (2, 9, None, 3.3, 56.0)),
    }
    got = history.merge_readings(sources).select("device_id", "ts", "source", "seq", "voltage", "soc", "copies").collect()
    assert sorted(tuple(r) for r in got) == [
        (1, at(10), "stored", 4, None, 51.0, 4),
        (1, at(11), "uploaded", 7, 3.6, None, 3),
        (2, at(11), "legacy", 3, 3.4, 55.0, 1),
    ]


def test_dates_are_replaced(spark, tmp_path):
    path, day = str(tmp_path / "history"), 86400
    table = lambda *v: history.merge_readings({"stored": rows(spark, *v)})
    read = lambda: sorted((r.seq, r.voltage) for r in store.read_current(spark, path, UNIFIED).collect())
    assert read() == []
    store.replace_dates(table((1, 1, at(0), 3.1, 1.0), (1, 2, at(day), 3.2, 1.0)), path)
    store.replace_dates(table((1, 1, at(0), 3.1, 1.0), (1, 2, at(day), 3.2, 1.0)), path)
    assert read() == [(1, 3.1), (2, 3.2)]
    store.replace_dates(table((1, 2, at(day), 3.5, 1.0), (1, 3, at(day + 9), 3.6, 1.0)), path)
    assert read() == [(1, 3.1), (2, 3.5), (3, 3.6)]
    assert store.read_current(spark, path, UNIFIED).filter(F.col("date") == dt.date(2026, 3, 1)).count() == 1


def test_second_run_changes_nothing(spark, data_dir):
    base = f"{data_dir}/odd"
    first = history.unified_history(spark, base).collect()
    again = history.unified_history(spark, base).collect()
    key = lambda r: (r.device_id, r.ts)
    assert sorted(first, key=key) == sorted(again, key=key)
    assert len({key(r) for r in first}) == len(first)
    inputs = spark.read.parquet(f"{base}/battery_readings.parquet").count()
    assert sum(r.copies for r in first) > inputs
