"""Upload validation and normalisation, one change to a good body per case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellscope.operators import ingest as I
from cellscope.sources import tables

GOOD = '{"timestamp":"2025-03-01T12:00:00Z","voltage":3.85,"soc":71.25,"temperature":22.4}'


def parse_one(spark, body):
    df = spark.createDataFrame([(1, 1, dt.datetime(2025, 3, 1), body)], "device_id long, seq long, received_at timestamp, body string")
    return I.parse_payloads(df).collect()[0]


@pytest.mark.parametrize(
    "body,reason",
    [
        (None, "Missing body"),
        ("{bad", "Malformed JSON"),
        ('{"timestamp":"2025-03-01T12:00:00Z","voltage":3.85,"soc":71.25} trailing', "Malformed JSON"),
        ("[1, 2]", "Malformed JSON"),
        ('{"voltage":3.85,"soc":71.25}', "Missing required fields"),
        ('{"timestamp":null,"voltage":3.85,"soc":71.25}', "Missing required fields"),
        ('{"timestamp":"","voltage":3.85,"soc":71.25}', "Missing required fields"),
        ('{"timestamp":0,"voltage":3.85,"soc":71.25}', "Missing required fields"),
        ('{"timestamp":false,"voltage":3.85,"soc":71.25}', "Missing required fields"),
        ('{"timestamp":"2025-03-01T12:00:00Z","soc":71.25}', "Missing required fields"),
        ('{"timestamp":"2025-03-01T12:00:00Z","voltage":3.85}', "Missing required fields"),
        ('{"timestamp":"soon","voltage":3.85,"soc":71.25}', "Invalid timestamp"),
        ('{"timestamp":true,"voltage":3.85,"soc":71.25}', "Invalid timestamp"),
        (GOOD, None),
    ],
)
def test_reject_reasons(spark, body, reason):
    assert parse_one(spark, body).reject_reason == reason


@pytest.mark.parametrize(
    "change,field,expected",
    [
        ('"timestamp":"2025-03-01T12:00:00-05:00"', "ts", dt.datetime(2025, 3, 1, 17, 0, 0)),
        ('"timestamp":1740830400000', "ts", dt.datetime(2025, 3, 1, 12, 0, 0)),
        ('"timestamp":"2025-03-01T12:00:00"', "ts", dt.datetime(2025, 3, 1, 12, 0, 0)),
        ('"voltage":null', "voltage", None),
        ('"voltage":"abc"', "voltage", None),
        ('"voltage":"3.9V"', "voltage", 3.9),
        ('"soc":0', "soc", 0.0),
        ('"temperature":0', "temperature", None),
        ('"temperature":"0"', "temperature", 0.0),
        ('"temperature":""', "temperature", None),
        ('"current":-500', "current_ma", -500.0),
    ],
)
def test_normalisation(spark, change, field, expected):
    key = change.split(":")[0].strip('"')
    fields = {"timestamp": '"2025-03-01T12:00:00Z"', "voltage": "3.85", "soc": "71.25", "temperature": "22.4"}
    fields[key] = change.split(":", 1)[1]
    body = "{" + ",".join(f'"{k}":{v}' for k, v in fields.items()) + ',"is_charging":false,"note":"x"}'
    row = parse_one(spark, body)
    assert row.reject_reason is None
    assert getattr(row, field) == expected


def test_absent_temperature_and_current(spark):
    row = parse_one(spark, '{"timestamp":"2025-03-01T12:00:00Z","voltage":3.85,"soc":71.25}')
    assert row.temperature is None and row.current_ma is None


def test_accepted_plus_rejected_is_input(spark, data_dir):
    uploads = tables.landing_payloads(spark, f"{data_dir}/odd")
    stored, rejected = I.ingest(uploads)
    assert stored.count() + rejected.count() == uploads.count()
    assert set(r[0] for r in rejected.select("reject_reason").distinct().collect()) <= set(I.REASONS)
    assert stored.filter(F.col("ts").isNull()).count() == 0


@pytest.mark.parametrize("time", ["2026-03-01T12:00Z", "2026-03-01 12:00", "2026-03-01T13:00+01:00", "2026-03-01T13:00+0100"])
def test_times_without_seconds(spark, time):
    row = parse_one(spark, f'{{"timestamp":"{time}","voltage":3.9,"soc":50}}')
    assert (row.reject_reason, row.ts) == (None, dt.datetime(2026, 3, 1, 12))


# Deliberately corrupted bodies: text after the object that would fit whatever the parser puts around it.
@pytest.mark.parametrize(
    "junk",
    [
        '{"a":1},"__body":%s', "{},%s", "%s,{}", "{}],[%s", '%s,1],{}', '%s,1,"__end":{}', "%s %s",
        '%s,{"mark":1}', '%s,{"mark":1}],{}', '%s,{"mark":1,"a":{}',
    ],
)
def test_text_after_the_object(spark, junk):
    assert parse_one(spark, junk.replace("%s", GOOD)).reject_reason == "Malformed JSON"


def test_a_filter_does_not_parse_again(spark):
    uploads = spark.range(3).selectExpr("id as device_id", "id as seq", "now() as received_at", "concat('{', id, '}') as body")
    for part in I.split_payloads(uploads):
        assert part._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1


def test_bodies_are_read_in_compiled_code(spark):
    uploads = spark.range(3).selectExpr("id as device_id", "id as seq", "now() as received_at", "concat('{', id, '}') as body")
    plan = I.parse_payloads(uploads)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "lambda" not in plan and "variant_get" not in plan


def test_refused_uploads_need_no_numbers(spark):
    uploads = spark.range(3).selectExpr("id as device_id", "id as seq", "now() as received_at", "concat('{', id, '}') as body")
    rejected = I.split_payloads(uploads)[1]
    # The type of the time is looked up, that of the numbers is not.
    assert rejected._jdf.queryExecution().optimizedPlan().toString().lower().count("schemaofvariant(") == 1


@pytest.mark.parametrize(
    "value,number",
    [
        ("true", None), ('{"a":1}', None), ("[1]", None), ('"NaN"', None), ('"1d"', 1.0), ('" 3.9V"', 3.9), ("1e999", float("inf")),
        ("12345678901234567890", 12345678901234567890.0), ('"0x1p3"', 0.0),
    ],
)
def test_odd_numbers(spark, value, number):
    row = parse_one(spark, f'{{"timestamp":"2025-03-01T12:00:00Z","voltage":{value},"soc":{value},"mark":"x","current":{value}}}')
    assert (row.reject_reason, row.voltage, row.soc, row.current_ma) == (None, number, number, number)


def test_uploads_with_nulls_and_copies_are_kept(spark):
    rows = [(None, None, None, GOOD), (1, 1, None, GOOD), (1, 1, None, GOOD), (None, 2, None, None), (2, None, None, "")]
    parsed = I.parse_payloads(spark.createDataFrame(rows, "device_id long, seq long, received_at timestamp, body string"))
    found = [(r.device_id, r.seq, r.reject_reason, r.voltage) for r in parsed.collect()]
    assert sorted(found, key=str) == sorted(
        [(None, None, None, 3.85), (1, 1, None, 3.85), (1, 1, None, 3.85), (None, 2, "Missing body", None), (2, None, "Malformed JSON", None)],
        key=str,
    )
