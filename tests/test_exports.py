"""The export jobs return one rendered row per stored reading, as rendered in one pass."""

from cellscope.plans import ingest
from cellscope.sources import exports, tables


def test_payload_export_matches_rendering(spark, small):
    got = ingest.payload_export(spark, small)
    want = exports.payloads(tables.battery_readings(spark, small))
    assert got.columns == ["device_id", "seq", "payload"]
    assert got.count() == tables.battery_readings(spark, small).count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_record_export_matches_rendering(spark, small):
    got = ingest.record_export(spark, small)
    want = exports.records(tables.battery_readings(spark, small))
    assert got.columns == ["device_id", "seq", "record"]
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
