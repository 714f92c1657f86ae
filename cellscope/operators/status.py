"""Latest state, history, chart series and dashboard status per device.

``latest`` is one aggregation with partial (map-side) combining, so a hot
device never gathers in one task; ``latest_n`` uses a ranking window that
Spark limits per partition before the shuffle; positions in ``history`` come
from a chunked running count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.columns import CAPACITY_MAH, cap_above, finite_or_null, seconds_between, with_fixed_text
from cellscope.operators.sequence import DEVICE, event_place, ordered_scan, reuse, seq_chunk, time_chunk


def latest(df: DataFrame) -> DataFrame:
    """Each device's newest row by (ts, seq), a null counting as oldest; an empty input gives no rows.

    Rows that share both must be copies.
    """
    others = [c for c in df.columns if c != DEVICE]
    return df.withColumn("_order", event_place()).groupBy(DEVICE).agg(*[F.max_by(c, "_order").alias(c) for c in others])


def latest_n(df: DataFrame, n: int = 2, rank: str = "rank") -> DataFrame:
    """The ``n`` newest rows per device by (ts, seq), newest first, with their rank."""
    w = Window.partitionBy(DEVICE).orderBy(F.col("ts").desc(), F.col("seq").desc())
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def history(df: DataFrame, *, chunk_seconds: int = 600, position: str = "position") -> DataFrame:
    """All rows with their 1-based position per device in (ts, seq) order."""
    return ordered_scan(
        df, ["ts", "seq"], time_chunk("ts", chunk_seconds), running_sum={position: F.lit(1).cast("long")}
    )


def polled_feed(df: DataFrame, *, arrived: str = "received_at", seconds: int = 5, chunk_seconds: int = 3600) -> DataFrame:
    """What a dashboard appends that polls each device's newest stored row every ``seconds`` seconds.

    A row can be polled from the first full step after its arrival. A poll returns the device's newest row by
    (ts, seq), and the dashboard appends it if it is strictly later than all it holds. So only the newest row of each
    step can appear, and it does if it beats every row of the steps before: no poll has to be listed. Adds
    ``polled_at``; rows without an arrival or sample time are never returned.
    """
    step = seconds * 1_000_000
    slot = F.expr(f"timestamp_micros(-(-unix_micros(`{arrived}`) - pmod(-unix_micros(`{arrived}`), {step})))")
    values = [c for c in df.columns if c not in (DEVICE, arrived)]
    newest = (
        df.filter(F.col(arrived).isNotNull() & F.col("ts").isNotNull())
        .groupBy(DEVICE, slot.alias("polled_at"))
        .agg(F.max(F.struct(F.col("ts").alias("_ts"), F.col("seq").alias("_seq"), *values)).alias("_row"))
        .select(DEVICE, "polled_at", *[F.col(f"_row.{c}") for c in values])
    )
    scanned = ordered_scan(newest, ["polled_at"], time_chunk("polled_at", chunk_seconds), max_before={"_held": F.col("ts")})
    return scanned.filter(F.col("_held").isNull() | (F.col("ts") > F.col("_held"))).drop("_held")


def late_arrivals(df: DataFrame, *, chunk_size: int = 65536) -> DataFrame:
    """Rows that arrived after a newer row of the same device, with the lateness in seconds."""
    scanned = ordered_scan(
        df, ["seq"], seq_chunk("seq", chunk_size), by_value=True, max_before={"newest_before": F.col("ts")}
    )
    return scanned.filter(F.col("newest_before") > F.col("ts")).withColumn(
        "lateness_seconds", (F.unix_micros("newest_before") - F.unix_micros("ts")) / F.lit(1e6)
    )


def metric_series(df: DataFrame) -> DataFrame:
    """Long-form chart points: one voltage and one SoC row per reading, nulls kept."""
    return df.select("device_id", "seq", "ts", "voltage", "soc").unpivot(
        ["device_id", "seq", "ts"], ["voltage", "soc"], "metric", "value"
    )


def status_level(df: DataFrame, low: float = 20.0) -> DataFrame:
    """``level``: SoC clamped to [0, 100] with NULL as 0; ``low_battery`` below ``low``."""
    soc = F.coalesce(F.col("soc"), F.lit(0.0))
    level = F.when(soc < 0, F.lit(0.0)).when(soc > 100, F.lit(100.0)).otherwise(soc)
    return df.withColumn("level", level).withColumn("low_battery", F.col("level") < F.lit(low))


def _shown(c: str, text: str):
    v = F.col(c)
    return F.when(v.isNotNull() & (v != 0), F.col(text)).otherwise(F.lit("N/A"))


def status_panel(df: DataFrame, fill_width: float = 46.0) -> DataFrame:
    """Display texts (2 decimals for voltage and SoC, 1 for temperature, N/A for NULL or 0)."""
    texts = with_fixed_text(df, {"_vt": ("voltage", 2), "_st": ("soc", 2), "_tt": ("temperature", 1)})
    return texts.select(
        "device_id",
        _shown("voltage", "_vt").alias("voltage_text"),
        _shown("soc", "_st").alias("soc_text"),
        _shown("temperature", "_tt").alias("temperature_text"),
        F.lit("N/A").alias("current_text"),
        "level",
        (F.col("level") / 100 * F.lit(fill_width)).alias("fill"),
        "low_battery",
        F.coalesce(F.col("is_charging"), F.lit(False)).alias("charging"),
    )


def ranked(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add each row's place in the order of all rows, from 1, without gathering them in one task.

    Spark deals the rows out by ranges of the order. Each range is ranked by itself and starts after the rows of
    the ranges before it; only the ranges' row counts reach the driver. Rows with equal values keep no fixed order.
    """
    dealt = reuse(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before, starts = 0, []
    for row in dealt.groupBy("_range").count().orderBy("_range").collect():
        starts += [F.lit(row["_range"]), F.lit(before).cast("long")]
        before += row["count"]
    if not starts:
        return dealt.drop("_range").withColumn(name, F.lit(0).cast("long"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn(name, F.create_map(*starts)[F.col("_range")] + place).drop("_range")


def battery_health(
    df: DataFrame, *, rated_mah: float = CAPACITY_MAH, max_pause: float = 12.0, max_step: float = 0.05, chunk_seconds: int = 600
) -> DataFrame:
    """Each device's real capacity, from the charge that its current moved and the SoC that this changed.

    Only steady steps count: readings at most ``max_pause`` seconds apart, both with SoC and at most ``max_step`` apart in it, and a
    current at the later one. Copies count once. A device whose steps moved less than 1% of SoC gets no capacity.
    """
    scanned = ordered_scan(
        df.withColumn("_soc", cap_above(finite_or_null("soc"), 100.0)), ["ts", "seq"], time_chunk("ts", chunk_seconds),
        prev={"_before": F.struct("ts", "seq", "_soc")},
    )
    copy = (F.col("_before.ts") == F.col("ts")) & (F.col("_before.seq") == F.col("seq"))
    step, mah, soc = moved_charge(max_pause, max_step)
    sums = scanned.groupBy(DEVICE).agg(
        F.count(F.when(step & ~copy, 1)).alias("steps"),
        F.coalesce(F.sum(mah), F.lit(0.0)).alias("moved_mah"),
        F.round(F.coalesce(F.sum(soc), F.lit(0.0)), 2).alias("moved_soc"),
    )
    capacity, health = health_percent(F.col("moved_mah"), F.col("moved_soc"), rated_mah)
    return sums.withColumns({"capacity_mah": capacity, "battery_health": health})


def moved_charge(max_pause: float = 12.0, max_step: float = 0.05) -> tuple[Column, Column, Column]:
    """Whether a reading ends a steady step, and the mAh and SoC that the step moved (null if it doesn't).

    Needs ``_soc``, and ``_before`` with the ``ts`` and ``_soc`` of the reading before. A copy moves nothing.
    """
    seconds = seconds_between("ts", "_before.ts")
    change = F.col("_soc") - F.col("_before._soc")
    current = finite_or_null("current_ma")
    step = (seconds <= max_pause) & (F.abs(change) <= max_step) & (current != 0)
    return step, F.when(step, F.abs(current) * seconds / 3600), F.when(step, F.when(current < 0, -change).otherwise(change))


def health_percent(moved_mah: Column, moved_soc: Column, rated_mah: float) -> tuple[Column, Column]:
    """Capacity in mAh and in percent of the rated one; null while less than 1% of SoC has moved."""
    capacity = F.when(moved_soc >= 1, moved_mah * 100 / moved_soc)
    return capacity, capacity / rated_mah * 100


def chart_points(df: DataFrame, *, columns: int = 1000, max_broadcast: int = 1_000_000) -> DataFrame:
    """Thin each device's voltage and SoC series to what a chart of ``columns`` columns can show.

    The time from a device's first reading to its last is cut into equal columns. Of each column the first and last
    point stay, and the earliest lowest and highest, so lines drawn through them show every peak and dip. The devices' time
    spans, one small row each, are broadcast up to ``max_broadcast`` devices and joined by a shuffle beyond. Readings are dealt
    out by device and hour first, because the task that reads a well compressed file would have too many to sort.
    """
    micros = F.unix_micros("ts")
    spans = reuse(df.groupBy(DEVICE).agg(F.min(micros).alias("_from"), F.max(micros).alias("_to")))
    small = spans.count() <= max_broadcast
    dealt = df.repartition(F.col(DEVICE), time_chunk("ts", 3600))
    points = metric_series(dealt).filter(F.col("value").isNotNull()).join(F.broadcast(spans) if small else spans, DEVICE)
    place = F.expr(f"({columns} * (unix_micros(ts) - _from)) div nullif(_to - _from, 0)")
    column = F.least(F.coalesce(place, F.lit(0)), F.lit(columns - 1)).cast("int")
    in_time, by_value = F.struct("ts", "seq", "value"), F.struct("value", "ts", "seq")
    kept = points.groupBy(DEVICE, "metric", column.alias("chart_column")).agg(
        F.min(in_time).alias("first"),
        F.max(in_time).alias("last"),
        F.min(by_value).alias("low"),
        F.min(F.struct((-F.col("value")).alias("_down"), "ts", "seq", "value")).alias("high"),
    )
    each = [F.struct(*[F.col(f"{point}.{c}") for c in ("seq", "ts", "value")]) for point in ("first", "last", "low", "high")]
    return kept.select(DEVICE, "metric", "chart_column", F.inline(F.array_distinct(F.array(*each))))
