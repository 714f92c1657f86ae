"""The forecaster's feature and label chain, per device in (ts, seq) order.

Stages, in the order that changes the result:

1. lookback (``recent``) and SoC cap;
2. ``time_diff`` and ``soc_diff`` against the previous row, then the
   single-pass jump filter (a lone spike drops the spike and its return);
3. slopes against the previous *surviving* row, over the pre-filter
   ``time_diff`` (the change and the interval may span different rows);
4. the 300-row trailing mean of the SoC slope;
5. runs of constant current and the time spent in each run;
6. SoC distances, time-to-full / time-to-empty labels, non-finite to NULL.

Stages 2 and 3 are chunked ordered scans (see ``operators.sequence``).
Stage 4 and 5 run on *position* chunks: each device's surviving rows are
numbered, cut into chunks of ``rows_per_chunk`` positions, and the last
``frame - 1`` rows of every chunk are copied into the next one as a halo, so
the trailing frame never needs rows from further back.  No step sorts a
device's whole history in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.columns import cap_above, finite_or_null, step_rate
from cellscope.operators.sequence import CHUNK, DEVICE, UNBOUNDED, ordered_scan, time_chunk

EVENT_ORDER = ["ts", "seq"]
MEASURED = ["voltage", "soc", "temperature", "current_ma"]
# Slopes are added up as whole numbers of two sizes, so that sums are exact: of this part of a unit, and of a 2**50th of it.
COARSE, FINE = 2.0**10, 2.0**50
LARGEST_SLOPE = 2.0**40  # per second; a frame of larger ones would not fit, so they count as infinite
# Four hours of readings every 5 seconds stay under the rows that a window keeps in memory.
CHUNK_SECONDS = 14_400
# With its halo, a chunk stays under the 4,096 rows that a window keeps in memory before it moves them to disk.
ROWS_PER_CHUNK = 3_700

FEATURE_COLUMNS = [
    "device_id", "seq", "ts", "voltage", "soc", "temperature", "current_ma", "time_diff", "soc_diff",
    "voltage_slope", "soc_slope", "current_change", "time_since_state_change",
    "soc_distance_to_full", "soc_distance_to_zero", "time_to_full", "time_to_zero",
]


def as_timestamp(value) -> Column:
    """A literal instant: a ``datetime`` or ISO text, read in the session time zone (UTC)."""
    if isinstance(value, dt.datetime):
        # As text: a literal datetime without a zone would be read in the zone of the driver's machine.
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")


def recent(df: DataFrame, as_of, days: int = 7, date_col: str | None = None) -> DataFrame:
    """Rows with ``ts >= as_of - days``, inclusive and with no upper bound.

    The bound is a constant, so it reaches the Parquet scan as a pushed filter;
    on a date-partitioned store pass ``date_col`` to prune partitions too.
    """
    start = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    out = df.filter(F.col("ts") >= start)
    if date_col:
        out = out.filter(F.col(date_col) >= F.to_date(start))
    return out


def _clean_measures(df: DataFrame, upper: float) -> DataFrame:
    """NaN counts as missing, as in the forecaster's frames; SoC capped from above."""
    return df.withColumns({c: finite_or_null(c) for c in MEASURED}).withColumn("soc", cap_above("soc", upper))


def jump_filter(
    df: DataFrame,
    *,
    max_step: float = 0.05,
    upper: float = 100.0,
    chunk_seconds: int = CHUNK_SECONDS,
    keep_rejects: bool = False,
) -> DataFrame:
    """Cap SoC, add ``time_diff`` / ``soc_diff`` and drop SoC jumps above ``max_step``.

    Keeps the chunk column and partitioning for the next stage, plus
    ``_td_us`` (``time_diff`` in integer microseconds, for exact sums) and
    ``previous_soc``.  With ``keep_rejects`` it keeps only the dropped rows.
    """
    capped = _clean_measures(df, upper)
    scanned = ordered_scan(
        capped,
        EVENT_ORDER,
        time_chunk("ts", chunk_seconds),
        prev={"_prev_ts": F.col("ts"), "previous_soc": F.col("soc")},
        keep_chunk=True,
    )
    scanned = scanned.withColumns(
        {
            "_td_us": F.coalesce(F.unix_micros("ts") - F.unix_micros("_prev_ts"), F.lit(0).cast("long")),
            "soc_diff": F.abs(F.col("soc") - F.col("previous_soc")),
        }
    ).withColumn("time_diff", F.col("_td_us") / F.lit(1e6)).drop("_prev_ts")
    jump = F.col("soc_diff") > F.lit(max_step)
    return scanned.filter(jump) if keep_rejects else scanned.filter(~jump | F.col("soc_diff").isNull())


def slopes_and_positions(survivors: DataFrame) -> DataFrame:
    """Slopes against the previous surviving row, positions and run-change flags.

    Input is ``jump_filter`` output (chunked).  Adds ``voltage_slope``,
    ``raw_soc_slope``, ``_exact_slope`` (the same, free of the
    SoC's binary noise), ``_pos`` (1-based position among surviving rows),
    ``_td_cum`` (running sum of ``_td_us``) and ``_change`` (a new current run
    starts here: the first row, a NULL on either side, or a different value).
    """
    scanned = ordered_scan(
        survivors,
        EVENT_ORDER,
        None,
        repartition=False,
        prev={"_pv": F.col("voltage"), "_ps": F.col("soc"), "_pc": F.col("current_ma")},
        running_sum={"_pos": F.lit(1).cast("long"), "_td_cum": F.col("_td_us")},
        store=True,
    )
    change = F.col("soc") - F.col("_ps")
    # SoC steps have few decimals. Rounding large numbers would take more digits than a double has.
    change = F.when(F.abs(change) < 1000, F.rint(change * 1e12) / 1e12).otherwise(change)
    return scanned.withColumns(
        {
            "voltage_slope": step_rate(F.col("voltage") - F.col("_pv"), "time_diff"),
            "raw_soc_slope": step_rate(F.col("soc") - F.col("_ps"), "time_diff"),
            "_exact_slope": step_rate(change, "time_diff"),
            "_change": F.col("_pc").isNull() | F.col("current_ma").isNull() | (F.col("current_ma") != F.col("_pc")),
        }
    ).drop("_pv", "_ps", "_pc")


def smooth_and_runs(df: DataFrame, *, frame: int = 300, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Trailing ``frame``-row mean of ``raw_soc_slope`` and current runs.

    ``soc_slope`` is the mean over the row and up to ``frame - 1`` earlier
    surviving rows, skipping NULLs, 0 when all are NULL.  It is the difference of
    two running sums, so its cost doesn't depend on ``frame``; the sums are whole numbers,
    so rises and falls that cancel out give exactly 0.  ``current_change``
    numbers runs of equal current from 1; ``time_since_state_change`` sums
    ``time_diff`` over the run up to the row, the run's first row included.
    """
    if rows_per_chunk < frame:
        raise ValueError("rows_per_chunk must hold at least one trailing frame")
    halo = frame - 1
    pchunk = F.floor((F.col("_pos") - 1) / F.lit(rows_per_chunk)).cast("long")
    offset = F.pmod(F.col("_pos") - 1, F.lit(rows_per_chunk))
    main = df.withColumns({"_pchunk": pchunk, "_halo": F.lit(False)})
    copies = df.filter(offset >= F.lit(rows_per_chunk - halo)).withColumns(
        {"_pchunk": pchunk + 1, "_halo": F.lit(True)}
    )
    w = Window.partitionBy(DEVICE, "_pchunk").orderBy("_pos")
    upto = w.rowsBetween(UNBOUNDED, 0)
    slope = F.when(F.abs("_exact_slope") < LARGEST_SLOPE, F.col("_exact_slope")) * COARSE
    sums = {"_coarse": F.floor(slope), "_fine": F.rint((slope - F.floor(slope)) * FINE).cast("long"), "_known": slope.isNotNull().cast("long")}
    # Time only grows along a device's rows, so the latest start of a run is the largest.
    run_start = F.when(F.col("_change"), F.col("_td_cum") - F.col("_td_us"))
    own_change = F.when(~F.col("_halo") & F.col("_change"), 1).otherwise(0)
    windowed = (
        main.unionByName(copies)
        .withColumns(
            {
                **{name: F.sum(F.coalesce(part, F.lit(0))).over(upto) for name, part in sums.items()},
                "_chg_in": F.sum(own_change).over(upto),
                "_base_in": F.max(run_start).over(upto),
            }
        )
        .withColumns({name: F.col(name) - F.coalesce(F.lag(name, frame).over(w), F.lit(0)) for name in sums})
        .filter(~F.col("_halo"))
    )
    # Quotients such as 0.01 / 3 leave a rest in the last places, far below any slope that SoC steps can make.
    total = F.col("_coarse") / F.lit(COARSE) + F.col("_fine") / F.lit(COARSE * FINE)
    mean = F.try_divide(F.round(total, 14), F.col("_known"))
    wc = Window.partitionBy(DEVICE).orderBy("_pchunk")
    earlier = wc.rowsBetween(UNBOUNDED, -1)
    bounds = (
        main.groupBy(DEVICE, "_pchunk")
        .agg(
            F.sum(F.col("_change").cast("long")).alias("_bc"),
            F.max(run_start).alias("_bb"),
        )
        .select(
            DEVICE,
            "_pchunk",
            F.sum("_bc").over(earlier).alias("_chg_off"),
            F.max("_bb").over(earlier).alias("_base_prev"),
        )
    )
    base = F.coalesce(F.col("_base_in"), F.col("_base_prev"))
    return (
        windowed.join(bounds, [DEVICE, "_pchunk"], "left")
        .withColumns(
            {
                "soc_slope": F.coalesce(mean, F.lit(0.0)),
                "current_change": (F.col("_chg_in") + F.coalesce(F.col("_chg_off"), F.lit(0))).cast("long"),
                "time_since_state_change": (F.col("_td_cum") - base) / F.lit(1e6),
            }
        )
        .drop(*sums, "_exact_slope", "_chg_in", "_base_in", "_chg_off", "_base_prev", "_halo", "_pchunk")
    )


def add_labels(df: DataFrame) -> DataFrame:
    """SoC distances and the time-to-full / time-to-empty labels, then non-finite to NULL.

    A smoothed slope of exactly 0 gets no label.  The charging label divides
    by the signed slope, so negative labels occur and are kept.
    """
    # Rows are filtered by their labels, so these mention the slope once each: Spark repeats the slope's whole formula in the
    # filter for each mention, and Java runs very long code many times slower.
    out = df.withColumns(
        {
            "soc_slope": F.when(F.col("soc_slope") != 0, F.col("soc_slope")),
            "soc_distance_to_full": F.lit(100.0) - F.col("soc"),
            "soc_distance_to_zero": F.col("soc"),
            "time_to_full": F.when(F.col("current_ma") > 0, F.try_divide(F.lit(100.0) - F.col("soc"), F.col("soc_slope"))),
            "time_to_zero": F.when(F.col("current_ma") < 0, F.try_divide(F.col("soc"), F.abs(F.col("soc_slope")))),
        }
    )
    doubles = [f.name for f in out.schema.fields if f.dataType.typeName() == "double"]
    return out.withColumns({c: finite_or_null(c) for c in doubles})


def feature_stages(
    readings: DataFrame,
    *,
    max_step: float = 0.05,
    frame: int = 300,
    chunk_seconds: int = CHUNK_SECONDS,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Everything up to the smoothed slope and runs, with internal columns kept.

    ``readings`` must already be restricted to the lookback.
    """
    sloped = slopes_and_positions(jump_filter(readings, max_step=max_step, chunk_seconds=chunk_seconds))
    return smooth_and_runs(sloped, frame=frame, rows_per_chunk=rows_per_chunk)


def feature_table(readings: DataFrame, **kwargs) -> DataFrame:
    """The full feature and label table, one row per surviving lookback row."""
    return add_labels(feature_stages(readings, **kwargs)).select(*FEATURE_COLUMNS)


def training_sets(features: DataFrame) -> DataFrame:
    """Labelled rows: charging rows with a time-to-full label, discharging rows with a time-to-empty label."""
    labelled = features.withColumns(
        {
            "regime": F.when((F.col("current_ma") > 0) & F.col("time_to_full").isNotNull(), F.lit("charging")).when(
                (F.col("current_ma") < 0) & F.col("time_to_zero").isNotNull(), F.lit("discharging")
            ),
        }
    ).filter(F.col("regime").isNotNull())
    return labelled.withColumn(
        "label", F.when(F.col("regime") == "charging", F.col("time_to_full")).otherwise(F.col("time_to_zero"))
    ).select(
        "device_id", "seq", "ts", "regime", "label", "voltage", "soc", "temperature", "voltage_slope",
        "soc_slope", "time_since_state_change", "soc_distance_to_full",
    )


MODEL_FEATURES = [
    "voltage", "soc", "temperature", "voltage_slope", "soc_slope", "time_since_state_change", "soc_distance_to_full",
]
