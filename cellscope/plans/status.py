"""Dashboard and monitoring jobs over the stored telemetry: latest state, history, series, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import cells
from cellscope.operators import status as ST
from cellscope.operators.charging import charging_flag as server_flag
from cellscope.operators.charging import latest_charging_flag
from cellscope.operators.features import as_timestamp
from cellscope.operators.ingest import parse_payloads
from cellscope.operators.sequence import ordered_scan, reuse, seq_chunk, time_chunk
from cellscope.schema import READING_COLUMNS, TELEMETRY
from cellscope.session import job_dir
from cellscope.sources import store, tables

LOW_LEVEL = 20.0


def latest_reading(spark: SparkSession, base: str) -> DataFrame:
    """Each device's newest stored reading by (ts, seq), all stored columns."""
    return ST.latest(tables.battery_readings(spark, base))


def charging_flag(spark: SparkSession, base: str) -> DataFrame:
    """The server's charging indicator for every stored reading."""
    return server_flag(tables.readings(spark, base)).select("device_id", "seq", "ts", "voltage", "is_charging")


def fleet_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading, charging indicator, charge level and low-battery flag per device."""
    latest_rows = latest_charging_flag(tables.readings(spark, base).drop("current_ma"))
    return ST.status_level(latest_rows, LOW_LEVEL).select(
        "device_id", "seq", "ts", "voltage", "soc", "temperature", "is_charging", "level", "low_battery"
    )


def low_battery_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices whose latest level is below 20%, lowest first (a ranked alert list)."""
    low = fleet_status(spark, base).filter(F.col("low_battery"))
    return ST.ranked(low, ["level", "device_id"]).select("rank", "device_id", "ts", "soc", "level")


def battery_health(spark: SparkSession, base: str) -> DataFrame:
    """Each battery's measured capacity, and its share of the rated one in percent."""
    return ST.battery_health(tables.readings(spark, base))


def complete_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """The stored table with its reserved columns filled: currents by direction, battery health and cycle count.

    The completed table is written by UTC date and read back.
    """
    path = job_dir(spark, "complete_telemetry")
    store.append(cells.complete(tables.battery_readings(spark, base)), path)
    return store.read(spark, path, TELEMETRY).drop(store.DATE)


def voltage_soc_curve(spark: SparkSession, base: str) -> DataFrame:
    """How charge level depends on voltage over the whole fleet, to correct the firmware's straight line."""
    return cells.voltage_soc_curve(tables.readings(spark, base))


def chart_history(spark: SparkSession, base: str) -> DataFrame:
    """Each device's whole history as its two charts can show it, with every peak and dip."""
    return ST.chart_points(tables.readings(spark, base))


def status_panel(spark: SparkSession, base: str) -> DataFrame:
    """The per-device status panel texts, fill and flags."""
    return ST.status_panel(fleet_status(spark, base))


def charging_rule_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Voltage-based charging flag against the measured current direction, per device."""
    flagged = server_flag(tables.readings(spark, base))
    state = (
        F.when(F.col("current_ma") > 0, F.lit("charging"))
        .when(F.col("current_ma") < 0, F.lit("discharging"))
        .when(F.col("current_ma") == 0, F.lit("idle"))
        .otherwise(F.lit("unknown"))
    )
    return flagged.groupBy("device_id", state.alias("state")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_charging"), 1)).alias("flagged")
    )


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Readings that arrived after a newer reading of the same device, and by how much."""
    return ST.late_arrivals(tables.readings(spark, base)).select(
        "device_id", "seq", "ts", "newest_before", "lateness_seconds"
    )


def history(spark: SparkSession, base: str) -> DataFrame:
    """Full history per device in ascending time, with each row's position."""
    return ST.history(tables.readings(spark, base)).select(
        "device_id", "position", "seq", "ts", "voltage", "soc", "temperature", "current_ma"
    )


def latest_two(spark: SparkSession, base: str) -> DataFrame:
    """The two newest readings of each device, newest first."""
    return ST.latest_n(tables.readings(spark, base), 2).select(
        "device_id", "rank", "seq", "ts", "voltage", "soc", "temperature", "current_ma"
    )


def metric_series(spark: SparkSession, base: str) -> DataFrame:
    """Voltage and SoC chart points, one of each per stored reading."""
    return ST.metric_series(tables.readings(spark, base))


def duplicate_readings_report(spark: SparkSession, base: str) -> DataFrame:
    """Per device: rows, distinct seq, exact repeated rows and re-sent samples."""
    stored = tables.battery_readings(spark, base)
    totals = stored.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("seq").alias("distinct_seq")
    )
    distinct_rows = stored.distinct().groupBy("device_id").agg(F.count(F.lit(1)).alias("_distinct"))
    content = ["device_id", "ts", "voltage", "soc", "temperature", "current_ma"]
    resent = (
        stored.groupBy(*content)
        .agg((F.countDistinct("seq") - 1).alias("_resent"))
        .groupBy("device_id")
        .agg(F.sum("_resent").alias("resent"))
    )
    return (
        totals.join(distinct_rows, "device_id", "left")
        .join(resent, "device_id", "left")
        .select(
            "device_id", "rows", "distinct_seq",
            (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
            F.coalesce(F.col("resent"), F.lit(0)).cast("long").alias("resent"),
        )
    )


def device_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per device and UTC day of ``ts``: a compact health row for dashboards.

    Copies of a reading (same ``device_id, seq``) count once.  The copies are
    removed by a shuffle on ``(device_id, seq)``, which spreads a hot device
    over many tasks; the daily aggregation then combines partially on the map
    side before it shuffles on ``(device_id, day)``.  The shuffle comes first: rows of a
    well compressed file would fill a task's memory if copies were looked for while reading.
    """
    stored = tables.battery_readings(spark, base).select(
        "device_id", "seq", "ts", "voltage", "soc", "temperature", "current_ma"
    )
    dealt = stored.repartition("device_id", "seq")
    readings = dealt.dropDuplicates(["device_id", "seq"]).withColumn("day", F.to_date("ts"))
    return readings.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("soc").alias("min_soc"),
        F.max("soc").alias("max_soc"),
        F.avg("soc").alias("avg_soc"),
        F.min("voltage").alias("min_voltage"),
        F.max("voltage").alias("max_voltage"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.count(F.when(F.col("current_ma") > 0, True)).alias("charging_readings"),
        F.count(F.when(F.col("current_ma") < 0, True)).alias("discharging_readings"),
    )


GAP_SECONDS = 300.0


def reading_gaps(spark: SparkSession, base: str, min_gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Per device, every pause between consecutive readings (in sample time) longer than the threshold.

    Devices sample about once a second, so a pause of minutes means the device
    went silent or its uploads were lost.  Consecutive readings come from a
    chunked ordered scan, so a device holding a large share of the rows is
    spread over many tasks; copies of a reading follow each other with no gap.
    """
    stored = tables.battery_readings(spark, base).select("device_id", "seq", "ts")
    scanned = ordered_scan(stored, ["ts", "seq"], time_chunk("ts"), prev={"gap_start": F.col("ts")})
    gap = (F.unix_micros("ts") - F.unix_micros("gap_start")) / F.lit(1e6)
    return (
        scanned.withColumn("gap_seconds", gap)
        .filter(F.col("gap_seconds") > F.lit(min_gap_seconds))
        .select("device_id", "gap_start", F.col("ts").alias("gap_end"), "gap_seconds")
    )


def charge_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per device, each session of charging or discharging with its span and SoC moved.

    The state of a reading is ``charging`` when its measured current is
    positive, ``discharging`` when negative and ``idle`` otherwise (zero or
    missing); a session is a run of consecutive readings (in sample time) in
    one state, numbered from 1 per device with idle runs counted in the
    numbering but not reported.  Copies of a reading count once; they are
    told apart in the scan itself, with no separate de-duplication shuffle.
    Both passes over the ordered readings are chunked scans, and the per-session
    aggregation combines partially before its shuffle, so one long session of
    a hot device never gathers in one task.
    """
    state = (
        F.when(F.col("current_ma") > 0, F.lit("charging"))
        .when(F.col("current_ma") < 0, F.lit("discharging"))
        .otherwise(F.lit("idle"))
    )
    readings = (
        tables.battery_readings(spark, base)
        .select("device_id", "seq", "ts", "soc", "current_ma")
        .withColumn("state", state)
    )
    order = ["ts", "seq"]
    flagged = ordered_scan(
        readings, order, time_chunk("ts"),
        prev={"_prev_state": F.col("state"), "_prev_seq": F.col("seq")}, keep_chunk=True,
    )
    starts = (F.col("_prev_state").isNull() | (F.col("_prev_state") != F.col("state"))).cast("long")
    numbered = ordered_scan(
        flagged.withColumn("_start", starts), order, None, repartition=False, running_sum={"session": F.col("_start")}
    )
    # Copies share (ts, seq), so they follow each other in the scan; keep the first.
    first_copy = F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq"))
    at = F.struct("ts", "seq")
    sessions = numbered.filter(first_copy).groupBy("device_id", "session", "state").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("soc", at).alias("soc_start"),
        F.max_by("soc", at).alias("soc_end"),
    )
    return sessions.filter(F.col("state") != "idle").select(
        "device_id", "session", "state", "start_ts", "end_ts",
        ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6)).alias("duration_seconds"),
        "readings", "soc_start", "soc_end", (F.col("soc_end") - F.col("soc_start")).alias("soc_change"),
    )


# --- dashboard merges -----------------------------------------------------------------------

LOADED_AT = "2026-03-08 00:00:00"


def _snapshot(readings: DataFrame, loaded_at) -> tuple[DataFrame, DataFrame]:
    """Split readings into what a dashboard loaded at ``loaded_at`` held, and what arrived after.

    A device's snapshot is its rows up to the last arrival (greatest ``seq``)
    sampled before ``loaded_at``; everything that arrived later is pushed live.
    """
    cut = readings.filter(F.col("ts") < as_timestamp(loaded_at)).groupBy("device_id").agg(
        F.max("seq").alias("_cut")
    )
    tagged = readings.join(cut, "device_id", "left")
    held = tagged.filter(F.col("seq") <= F.col("_cut")).drop("_cut")
    live = tagged.filter(F.col("_cut").isNull() | (F.col("seq") > F.col("_cut"))).drop("_cut")
    return held, live


def merge_live_rows(held: DataFrame, live: DataFrame, *, chunk_size: int = 65536) -> DataFrame:
    """History in time order, then every live row in arrival order; repeats and late rows kept."""
    hist = ST.history(held).withColumn("source", F.lit("history"))
    counts = held.groupBy("device_id").agg(F.count(F.lit(1)).alias("_held"))
    pushed = ordered_scan(
        live, ["seq"], seq_chunk("seq", chunk_size), running_sum={"_arrival": F.lit(1).cast("long")}
    )
    pushed = pushed.join(counts, "device_id", "left").withColumns(
        {"position": F.coalesce(F.col("_held"), F.lit(0)) + F.col("_arrival"), "source": F.lit("live")}
    )
    cols = ["device_id", "position", "source", *[c for c in READING_COLUMNS if c != "device_id"]]
    return hist.select(*cols).unionByName(pushed.select(*cols))


def merge_live(spark: SparkSession, base: str, loaded_at=LOADED_AT) -> DataFrame:
    """Dashboard history loaded at ``loaded_at`` followed by every row pushed live after it."""
    held, live = _snapshot(tables.readings(spark, base), loaded_at)
    return merge_live_rows(held, live)


def append_if_newer_rows(held: DataFrame, polled: DataFrame) -> DataFrame:
    """Append each device's polled latest row when nothing is held or it is strictly newer."""
    newest = held.groupBy("device_id").agg(F.max("ts").alias("_held_max"))
    candidate = ST.latest(polled).join(newest, "device_id", "left")
    appended = candidate.filter(F.col("_held_max").isNull() | (F.col("ts") > F.col("_held_max"))).drop("_held_max")
    return held.withColumn("appended", F.lit(False)).unionByName(appended.withColumn("appended", F.lit(True)))


def append_if_newer(spark: SparkSession, base: str, loaded_at=LOADED_AT) -> DataFrame:
    """One poll after loading: the held snapshot plus each device's latest row if strictly newer."""
    readings = tables.readings(spark, base)
    held, _ = _snapshot(readings, loaded_at)
    return append_if_newer_rows(held, readings)


def dashboard_poll_feed(spark: SparkSession, base: str, seconds: int = 5) -> DataFrame:
    """What a dashboard shows that polls every ``seconds`` seconds while the uploads come in.

    Uploads are stored as ingest accepts them, each when it is received.
    """
    # Bodies are costly to parse, so the parsed rows are kept for the filter and the scan's branches.
    parsed = reuse(parse_payloads(tables.landing_payloads(spark, base)).drop("body"))
    stored = parsed.filter(F.col("reject_reason").isNull()).select("device_id", "received_at", *[c for c in READING_COLUMNS if c != "device_id"])
    return ST.polled_feed(stored, seconds=seconds).select(
        "device_id", "polled_at", *[c for c in READING_COLUMNS if c != "device_id"]
    )


# --- reference SQL (DuckDB or any engine with window frames), used by the tests --------------

LATEST_READING_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) AS rn
  FROM battery_readings
) WHERE rn = 1
"""

HISTORY_SQL = """
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY ts, seq) AS position,
       seq, ts, voltage, soc, temperature, current_ma
FROM battery_readings
"""

LATEST_TWO_SQL = """
SELECT * FROM (
  SELECT device_id, CAST(row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) AS INTEGER) AS rank,
         seq, ts, voltage, soc, temperature, current_ma
  FROM battery_readings
) WHERE rank <= 2
"""

LATE_ARRIVALS_SQL = """
SELECT device_id, seq, ts, newest_before, (epoch_us(newest_before) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM (
  SELECT *, max(ts) OVER (PARTITION BY device_id ORDER BY seq
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM battery_readings
) WHERE newest_before > ts
"""

METRIC_SERIES_SQL = """
SELECT device_id, seq, ts, 'voltage' AS metric, voltage AS value FROM battery_readings
UNION ALL
SELECT device_id, seq, ts, 'soc' AS metric, soc AS value FROM battery_readings
"""

DUPLICATE_READINGS_SQL = """
WITH totals AS (
  SELECT device_id, count(*) AS rows, count(DISTINCT seq) AS distinct_seq FROM battery_readings GROUP BY device_id
), distinct_rows AS (
  SELECT device_id, count(*) AS n FROM (SELECT DISTINCT * FROM battery_readings) GROUP BY device_id
), resent AS (
  SELECT device_id, sum(c - 1) AS resent FROM (
    SELECT device_id, count(DISTINCT seq) AS c FROM battery_readings
    GROUP BY device_id, ts, voltage, soc, temperature, current_ma
  ) GROUP BY device_id
)
SELECT t.device_id, t.rows, t.distinct_seq, t.rows - d.n AS exact_repeats, CAST(coalesce(r.resent, 0) AS BIGINT) AS resent
FROM totals t JOIN distinct_rows d USING (device_id) LEFT JOIN resent r USING (device_id)
"""

DAILY_ROLLUP_SQL = """
WITH readings AS (
    SELECT DISTINCT ON (device_id, seq) device_id, seq, ts, voltage, soc, temperature, current_ma
    FROM battery_readings
)
SELECT device_id, CAST(ts AS DATE) AS day, COUNT(*) AS readings,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       MIN(soc) AS min_soc, MAX(soc) AS max_soc, AVG(soc) AS avg_soc,
       MIN(voltage) AS min_voltage, MAX(voltage) AS max_voltage,
       AVG(temperature) AS avg_temperature, MAX(temperature) AS max_temperature,
       COUNT(*) FILTER (WHERE current_ma > 0) AS charging_readings,
       COUNT(*) FILTER (WHERE current_ma < 0) AS discharging_readings
FROM readings
GROUP BY device_id, CAST(ts AS DATE)
"""

READING_GAPS_SQL = """
WITH r AS (
    SELECT device_id, ts, LAG(ts) OVER (PARTITION BY device_id ORDER BY ts, seq) AS gap_start
    FROM battery_readings
)
SELECT device_id, gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM r
WHERE (epoch_us(ts) - epoch_us(gap_start)) / 1e6 > 300
"""

CHARGE_SESSIONS_SQL = """
WITH r AS (
    SELECT DISTINCT ON (device_id, seq) device_id, seq, ts, soc,
           CASE WHEN current_ma > 0 THEN 'charging' WHEN current_ma < 0 THEN 'discharging' ELSE 'idle' END AS state
    FROM battery_readings
), f AS (
    SELECT *, CASE WHEN LAG(state) OVER (PARTITION BY device_id ORDER BY ts, seq) IS DISTINCT FROM state
                   THEN 1 ELSE 0 END AS start
    FROM r
), n AS (
    SELECT *, SUM(start) OVER (PARTITION BY device_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session
    FROM f
)
SELECT device_id, session, state, MIN(ts) AS start_ts, MAX(ts) AS end_ts,
       (epoch_us(MAX(ts)) - epoch_us(MIN(ts))) / 1e6 AS duration_seconds, COUNT(*) AS readings,
       first(soc ORDER BY ts, seq) AS soc_start, last(soc ORDER BY ts, seq) AS soc_end,
       last(soc ORDER BY ts, seq) - first(soc ORDER BY ts, seq) AS soc_change
FROM n
WHERE state <> 'idle'
GROUP BY device_id, session, state
"""

BATTERY_HEALTH_SQL = """
WITH readings AS (
    SELECT DISTINCT ON (device_id, seq) device_id, seq, ts, least(soc, 100) AS soc, soc IS NULL AS no_soc, current_ma FROM battery_readings
), steps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS us, soc - lag(soc) OVER w AS change,
           NOT no_soc AND NOT lag(no_soc) OVER w AS known
    FROM readings WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)
), sums AS (
    SELECT device_id, count(*) FILTER (WHERE ok) AS steps,
           coalesce(sum(abs(current_ma) * us / 1e6) FILTER (WHERE ok), 0) / 3600 AS moved_mah,
           round(coalesce(sum(CASE WHEN current_ma < 0 THEN -change ELSE change END) FILTER (WHERE ok), 0), 2) AS moved_soc
    FROM (SELECT *, coalesce(known AND us <= 12000000 AND abs(change) <= 0.05 AND current_ma <> 0, false) AS ok FROM steps)
    GROUP BY device_id
)
SELECT *, capacity_mah / 2000 * 100 AS battery_health
FROM (SELECT *, CASE WHEN moved_soc >= 1 THEN 100 * moved_mah / moved_soc END AS capacity_mah FROM sums)
"""

COMPLETE_TELEMETRY_SQL = """
WITH once AS (
    SELECT DISTINCT device_id, seq, ts, CASE WHEN soc > 100 THEN 100 ELSE soc END AS soc, current_ma FROM battery_readings
), steps AS (
    SELECT *, epoch_us(ts) / 1e6 - lag(epoch_us(ts)) OVER w / 1e6 AS seconds, soc - lag(soc) OVER w AS change
    FROM once WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)
), moved AS (
    SELECT *, seconds <= 12 AND abs(change) <= 0.05 AND current_ma <> 0 AS steady FROM steps
), sums AS (
    SELECT device_id, seq, ts,
        sum(CASE WHEN steady THEN abs(current_ma) * seconds / 3600 END) OVER w AS mah,
        round(sum(CASE WHEN steady THEN sign(current_ma) * change END) OVER w, 2) AS moved_soc,
        coalesce(sum(CASE WHEN current_ma < 0 AND seconds <= 300 THEN -current_ma * seconds END) OVER w, 0) AS drawn,
        count(current_ma) OVER w AS reported
    FROM moved WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)
)
SELECT r.device_id, r.seq, r.ts, voltage, soc, temperature, current_ma,
    CASE WHEN current_ma IS NOT NULL THEN greatest(current_ma, 0) END AS charging_current,
    CASE WHEN current_ma IS NOT NULL THEN greatest(-current_ma, 0) END AS discharging_current,
    CASE WHEN moved_soc >= 1 THEN 100 * mah / moved_soc / 2000 * 100 END AS battery_health,
    CASE WHEN reported > 0 THEN floor(round(drawn, 3) / 7200000)::INT END AS cycle_count
FROM battery_readings r JOIN sums s ON r.device_id = s.device_id AND r.seq = s.seq AND r.ts = s.ts
"""

VOLTAGE_SOC_CURVE_SQL = """
WITH once AS (
    SELECT DISTINCT device_id, seq, ts, voltage, soc, temperature, current_ma FROM battery_readings
    WHERE voltage IS NOT NULL AND soc IS NOT NULL AND current_ma IS NOT NULL AND NOT (soc = 0 AND voltage > 3.0)
)
SELECT CASE WHEN current_ma > 0 THEN 'charging' WHEN current_ma < 0 THEN 'discharging' ELSE 'idle' END AS state, voltage,
    count(*) AS readings, count(DISTINCT device_id) AS devices, median(least(soc, 100)) AS median_soc,
    greatest(0, least(100, (voltage - 3.0) / 1.2 * 100)) AS firmware_soc
FROM once GROUP BY ALL
"""

CHART_HISTORY_SQL = """
WITH spans AS (
    SELECT device_id, min(epoch_us(ts)) AS a, max(epoch_us(ts)) AS z FROM battery_readings GROUP BY device_id
), points AS (
    SELECT DISTINCT device_id, seq, ts, 'voltage' AS metric, voltage AS value FROM battery_readings WHERE voltage IS NOT NULL
    UNION ALL
    SELECT DISTINCT device_id, seq, ts, 'soc', soc FROM battery_readings WHERE soc IS NOT NULL
), placed AS (
    SELECT points.*, CASE WHEN a = z THEN 0 ELSE least(999, 1000 * (epoch_us(ts) - a) // (z - a)) END::INT AS chart_column
    FROM points JOIN spans USING (device_id)
)
SELECT device_id, metric, chart_column, seq, ts, value FROM placed
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY device_id, metric, chart_column ORDER BY ts, seq),
    row_number() OVER (PARTITION BY device_id, metric, chart_column ORDER BY ts DESC, seq DESC),
    row_number() OVER (PARTITION BY device_id, metric, chart_column ORDER BY value, ts, seq),
    row_number() OVER (PARTITION BY device_id, metric, chart_column ORDER BY value DESC, ts, seq)
)
"""
