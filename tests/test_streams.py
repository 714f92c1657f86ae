"""Streams that stop and restart between parts give what one batch over all rows gives."""

from pyspark.sql import functions as F

from cellscope import schema as S
from cellscope.operators import ingest, sensors
from cellscope.sources import exports, store
from cellscope.streaming import jobs

from helpers import SENSOR_DDL, at


def same_rows(got, want):
    want = want.select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def feed(parts, landing, start):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        queries = start()
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()


# Made-up uploads: (device, seq, second, voltage). Row 3 comes again in the next part, row 5 in the last two.
UPLOADS = [
    [(1, 1, 10, 3.70), (1, 2, 20, 3.60), (1, 3, 30, 3.75), (2, 1, 5, 3.9)],
    [(1, 3, 30, 3.75), (1, 4, 15, 3.90), (1, 5, 40, 3.66), (2, 1, 5, 3.9)],
    [(1, 5, 40, 3.66), (1, 5, 40, 3.66)],
    [(1, 5, 40, 3.66), (1, 6, 50, 3.72), (2, 2, 6, 3.0), (2, 3, 7, 3.95)],
]


def test_upload_copies_across_parts(spark, tmp_path):
    body = lambda t, v: f'{{"timestamp":"2026-03-01T00:00:{t:02d}Z","voltage":{v},"soc":50}}'
    parts = [spark.createDataFrame([(d, s, at(t), body(t, v)) for d, s, t, v in part], S.PAYLOADS) for part in UPLOADS]
    landing, telemetry, refused, progress = (str(tmp_path / n) for n in ("landing", "telemetry", "refused", "progress"))
    feed(parts, landing, lambda: jobs.start_ingest(spark, landing, telemetry, refused, progress))
    stored, _ = ingest.ingest(spark.read.parquet(landing))
    same_rows(store.read(spark, telemetry, S.INGESTED).drop(store.DATE), stored)


def test_repeated_batch_is_stored_once(spark, tmp_path):
    body = lambda t, v: f'{{"timestamp":"2026-03-01T00:00:{t:02d}Z","voltage":{v},"soc":50}}'
    parts = [spark.createDataFrame([(d, s, at(t), body(t, v)) for d, s, t, v in part], S.PAYLOADS) for part in UPLOADS[:2]]
    landing, telemetry, refused, progress = (str(tmp_path / n) for n in ("landing", "telemetry", "refused", "progress"))
    start = lambda: jobs.start_ingest(spark, landing, telemetry, refused, progress)
    feed(parts, landing, start)
    files = sorted(store.read(spark, telemetry, S.INGESTED).inputFiles())
    # As if the job had died after writing its last batch and before noting that.
    for note in ("1", ".1.crc"):
        (tmp_path / "progress" / "telemetry" / "commits" / note).unlink()
    for query in start():
        query.awaitTermination()
    assert sorted(store.read(spark, telemetry, S.INGESTED).inputFiles()) == files
    same_rows(store.read(spark, telemetry, S.INGESTED).drop(store.DATE), ingest.ingest(spark.read.parquet(landing))[0])


# Made-up samples: (seq, voltage, raw SoC, thermistor count, gauge started).
SAMPLES = [
    [(1, 3.60, 0.0, 100, True), (2, 3.70, 50.0, 2048, True)],
    [(2, 3.70, 50.0, 2048, True), (3, 3.71, 50.01, 100, True)],
    [(3, 3.71, 50.01, 100, True), (3, 3.71, 50.01, 100, True)],
    [(3, 3.71, 50.01, 100, True), (4, 3.60, 99.5, 2100, True), (5, 3.60, 99.0, 4000, False)],
]


def test_sample_copies_across_parts(spark, tmp_path):
    parts = [spark.createDataFrame([(1, r[0], at(r[0]), *r[1:]) for r in part], SENSOR_DDL) for part in SAMPLES]
    landing, middle, telemetry = (str(tmp_path / n) for n in ("landing", "conditioned", "telemetry"))

    def start():
        jobs.start_condition(spark, landing, middle, str(tmp_path / "progress1")).awaitTermination()
        return jobs.start_encode_ingest(spark, middle, telemetry, str(tmp_path / "progress2"))

    feed(parts, landing, start)
    want = sensors.condition(spark.read.parquet(landing)).select(*sensors.CONDITIONED_COLUMNS)
    same_rows(jobs.read_conditioned(spark, middle), want)
    uploads = exports.with_payload(want, "body").withColumn("received_at", F.lit(None).cast("timestamp"))
    same_rows(store.read(spark, telemetry, S.INGESTED).drop(store.DATE), ingest.ingest(uploads)[0])


def test_low_battery_alerts(spark, tmp_path):
    # Made-up uploads: (device, seq, SoC as JSON). Copies come again in later parts, and one upload is refused.
    parts = [
        [(1, 1, "25"), (1, 2, "19.9"), (1, 3, "12"), (2, 1, "null"), (3, 1, "20")],
        [(1, 3, "12"), (1, 4, "-3"), (2, 1, "null"), (2, 2, "5"), (3, 2, '"x"}')],
        [(1, 5, "130"), (1, 5, "130"), (3, 3, "19")],
        [(1, 5, "130"), (1, 6, "0"), (2, 3, "55"), (2, 4, "7"), (3, 3, "19")],
    ]
    body = lambda seq, soc: f'{{"timestamp":"2026-03-01T00:00:{seq:02d}Z","voltage":3.7,"soc":{soc}}}'
    frames = [spark.createDataFrame([(d, s, at(s), body(s, soc)) for d, s, soc in part], S.PAYLOADS) for part in parts]
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "alerts", "progress"))
    feed(frames, landing, lambda: jobs.start_low_battery_alerts(spark, landing, out, progress))
    got = sorted((r.device_id, r.seq, r.ts, r.level, r.previous_level) for r in spark.read.parquet(out).collect())
    assert got == [
        (1, 2, at(2), 19.9, 25.0), (1, 6, at(6), 0.0, 100.0), (2, 1, at(1), 0.0, None), (2, 4, at(4), 7.0, 55.0), (3, 3, at(3), 19.0, 20.0),
    ]


def test_latest_status_sorts_no_readings(spark, tmp_path, capsys):
    row = lambda seq, t, volts: (1, seq, at(t), volts, 50.0, 20.0, 0.0, None, None, None, None)
    parts = [[row(1, 5, 3.7), row(2, 9, None)], [row(3, 7, 3.8), row(4, 9, 3.9)], [row(5, 1, 3.6)]]
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "latest", "progress"))
    queries = []

    def start():
        queries.append(jobs.start_latest_status(spark, landing, out, progress, trigger={"availableNow": True}))
        return queries[-1]

    feed([spark.createDataFrame(part, S.TELEMETRY) for part in parts], landing, start)
    assert [(r.seq, r.voltage) for r in jobs.read_latest_status(spark, out).collect()] == [(4, 3.9)]
    capsys.readouterr()
    queries[0].explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
