"""What the readings tell about the cells themselves: charge moved, wear, and how charge level depends on voltage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.columns import CAPACITY_MAH, cap_above, finite_or_null, seconds_between, soc_from_voltage
from cellscope.operators.sequence import DEVICE, ordered_scan, reuse, time_chunk
from cellscope.operators.status import health_percent, moved_charge


def complete(df: DataFrame, *, rated_mah: float = CAPACITY_MAH, max_pause: float = 300.0, chunk_seconds: int = 600) -> DataFrame:
    """Fill ``charging_current``, ``discharging_current``, ``battery_health`` and ``cycle_count`` of every reading.

    Health and cycles tell what was known at each reading, in (ts, seq) order, so later readings never change them. A
    cycle is a discharge of ``rated_mah`` in all, in however many parts; currents over pauses longer than
    ``max_pause`` seconds don't count. Copies of a reading get its values and move no charge of their own.
    """
    current = finite_or_null("current_ma")
    scanned = ordered_scan(
        df.withColumn("_soc", cap_above(finite_or_null("soc"), 100.0)), ["ts", "seq"], time_chunk("ts", chunk_seconds),
        prev={"_before": F.struct("ts", "seq", "_soc")}, keep_chunk=True,
    )
    seconds = seconds_between("ts", "_before.ts")
    _, mah, soc = moved_charge()
    steps = scanned.withColumns(
        {
            "_copy": F.coalesce((F.col("_before.ts") == F.col("ts")) & (F.col("_before.seq") == F.col("seq")), F.lit(False)),
            "_mah": mah,
            "_moved": soc,
            "_drawn": F.when((current < 0) & (seconds <= max_pause), -current * seconds),
            "_reported": current.isNotNull().cast("long"),
        }
    ).drop("_before", "_soc")
    # A reading sorts before its copies, so that they share the sums it has reached.
    summed = ordered_scan(
        reuse(steps), ["ts", "seq", "_copy"], None, repartition=False,
        running_sum={f"_sum{c}": F.col(c) for c in ("_mah", "_moved", "_drawn", "_reported")},
    )
    _, health = health_percent(F.col("_sum_mah"), F.round("_sum_moved", 2), rated_mah)
    # Rounding takes away what adding up doubles leaves just below a full cycle.
    cycles = F.floor(F.round("_sum_drawn", 3) / F.lit(rated_mah * 3600)).cast("int")
    return summed.withColumns(
        {
            "charging_current": F.when(current > 0, current).when(current.isNotNull(), F.lit(0.0)),
            "discharging_current": F.when(current < 0, -current).when(current.isNotNull(), F.lit(0.0)),
            "battery_health": health,
            "cycle_count": F.when(F.col("_sum_reported") > 0, cycles),
        }
    ).select(*df.columns)


def voltage_soc_curve(df: DataFrame) -> DataFrame:
    """The exact median SoC at each voltage while charging, discharging and idle, next to the firmware's estimate.

    Readings without voltage, SoC or current are left out, and so are false zeros. Spark first counts equal levels, so a
    frequent voltage reaches one task as a table of levels and counts, not as readings.
    """
    measured = df.select(DEVICE, "seq", *[finite_or_null(c).alias(c) for c in ("voltage", "soc", "current_ma")]).dropna()
    current = F.col("current_ma")
    state = F.when(current > 0, F.lit("charging")).when(current < 0, F.lit("discharging")).otherwise(F.lit("idle"))
    counted = (
        measured.filter(~((F.col("soc") == 0) & (F.col("voltage") > 3.0)))
        .dropDuplicates([DEVICE, "seq"])
        .groupBy(state.alias("state"), "voltage", cap_above("soc", 100.0).alias("soc"), DEVICE)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    levels = counted.groupBy("state", "voltage", "soc").agg(F.sum("_n").alias("_n"))
    medians = levels.groupBy("state", "voltage").agg(
        F.sum("_n").alias("readings"), F.percentile("soc", 0.5, F.col("_n")).alias("median_soc")
    )
    devices = counted.select("state", "voltage", DEVICE).distinct().groupBy("state", "voltage").agg(F.count(DEVICE).alias("devices"))
    return medians.join(devices, ["state", "voltage"]).select(
        "state", "voltage", "readings", "devices", "median_soc", soc_from_voltage("voltage").alias("firmware_soc")
    )
