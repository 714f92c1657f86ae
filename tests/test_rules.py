"""Small rules on values worked out by hand."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cellscope.functions.columns import fixed_text
from cellscope.operators import features, ingest, legacy
from cellscope.plans import status

from helpers import at


def test_fixed_text_rounds_correctly(spark):
    cases = [(0.28500000000000003, 2, "0.29"), (1.0499999999999998, 1, "1.0"), (1.005, 2, "1.00"), (0.125, 2, "0.13"), (-0.125, 2, "-0.13"), (7.0, 2, "7.00")]
    for value, places, text in cases:
        assert spark.range(1).select(fixed_text(F.lit(value), places)).first()[0] == text


def test_legacy_time_may_have_any_white_space_around(spark):
    texts = ["\t2026-03-01 10:00:00", "\n 2026-03-01 10:00:00\r\n", "2026-03-01 10:00:00", "2026-03-01\t10:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(legacy.parse_legacy_time("t")).collect()
    assert [r[0] is not None for r in rows] == [True, True, True, False]


def test_naive_datetime_is_utc(spark):
    instant = dt.datetime(2026, 3, 2)
    aware = instant.replace(tzinfo=dt.timezone.utc)
    micros = [F.unix_micros(features.as_timestamp(v)) for v in (instant, aware, "2026-03-02 00:00:00")]
    assert set(spark.range(1).select(*micros).first()) == {int(aware.timestamp() * 1e6)}


GOOD = '{"timestamp":"2026-03-01T12:00:00Z","voltage":3.8,"soc":70}'


@pytest.mark.parametrize(
    "body,reason",
    [
        (GOOD, None),
        (f"  {GOOD}\n", None),
        (GOOD.replace("T12:00:00Z", ""), None),
        (GOOD + ' {"x":1}', ingest.MALFORMED),
        (GOOD + " junk}", ingest.MALFORMED),
        (GOOD + "}", ingest.MALFORMED),
        (GOOD + ',"x":{}', ingest.MALFORMED),
        (GOOD.replace("2026-03-01T12:00:00Z", "soon"), ingest.INVALID_TS),
    ],
)
def test_upload_reasons(spark, body, reason):
    """The bodies are made up; several are broken on purpose."""
    row = ingest.parse_payloads(spark.createDataFrame([(body,)], "body string")).first()
    assert row.reject_reason == reason and (row.ts is None) == (reason is not None)


def test_live_copies_get_positions_of_their_own(spark):
    row = lambda seq, t: (1, seq, at(t), 3.7, 50.0, 20.0, 0.0)
    ddl = "device_id long, seq long, ts timestamp, voltage double, soc double, temperature double, current_ma double"
    table = lambda rows: spark.createDataFrame(rows, ddl)
    got = status.merge_live_rows(table([row(1, 0), row(2, 1)]), table([row(3, 2), row(3, 2), row(4, 3)]))
    assert sorted((r.position, r.seq) for r in got.collect()) == [(1, 1), (2, 2), (3, 3), (4, 3), (5, 4)]


def test_fixed_text_of_common_values(spark):
    values = [sign * (n / 1000 + tiny) for n in range(0, 6000, 7) for sign in (1, -1) for tiny in (0.0, 1e-9)] + [123456789.126, 1e12, 0.995]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", fixed_text("v", 2).alias("text"))
    for value, text in rows.collect():
        want = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert text == str(abs(want) if want == 0 else want)
