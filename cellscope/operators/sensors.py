"""Device-side conditioning of raw gauge and thermistor samples.

Per device in arrival (``seq``) order; copies of a row (same ``seq``) get the
same result because "previous" always means the previous distinct ``seq``:

* ``temp_c`` from the 12-bit count; readings outside [15, 35] degrees are held
  at the last in-range value (22.0 before any);
* SoC repair: a false zero at a live voltage is replaced by the voltage
  estimate, then capped at 99; a gauge that never started reports 0;
* gauge fault: raw SoC over 99, a step over 0.05 from the previous repaired
  SoC (0 before the first row), or zero at a live voltage;
* charging latch: the first (boot) row starts at ``voltage >= 3.7``; a rise of
  0.05 V sets it, a drop of 0.05 V clears it, anything else keeps it.

All carried values run as chunked scans over ``(device_id, seq chunk)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.columns import cap_above, soc_from_voltage, thermistor_celsius
from cellscope.operators.sequence import ordered_scan, reuse, seq_chunk

TEMP_LO, TEMP_HI, TEMP_SEED = 15.0, 35.0, 22.0


def with_temperature(df: DataFrame, *, lo: float = TEMP_LO, hi: float = TEMP_HI, seed: float = TEMP_SEED,
                     chunk_size: int = 65536) -> DataFrame:
    """Add ``temp_c``, held ``temperature`` and ``held``."""
    temp_c = thermistor_celsius("temp_adc")
    in_range = temp_c.between(lo, hi)
    scanned = ordered_scan(
        df.withColumn("temp_c", temp_c),
        ["seq"],
        seq_chunk("seq", chunk_size),
        by_value=True,
        last_valid={"_held_t": F.when(in_range, temp_c)},
    )
    return scanned.withColumns(
        {"temperature": F.coalesce(F.col("_held_t"), F.lit(seed)), "held": ~F.col("temp_c").between(lo, hi)}
    ).drop("_held_t")


def repaired_soc(df: DataFrame, *, empty_v: float = 3.0, full_v: float = 4.2, cap: float = 99.0) -> DataFrame:
    """Add the repaired ``soc`` and ``repaired`` (the voltage estimate was used)."""
    false_zero = F.col("gauge_ok") & (F.col("raw_soc") == 0) & (F.col("voltage") > F.lit(empty_v))
    soc = F.when(~F.col("gauge_ok"), F.lit(0.0)).otherwise(
        cap_above(F.when(false_zero, soc_from_voltage("voltage", empty_v, full_v)).otherwise(F.col("raw_soc")), cap)
    )
    return df.withColumns({"soc": soc, "repaired": false_zero})


def condition(df: DataFrame, *, max_step: float = 0.05, rise: float = 0.05, drop: float = -0.05,
              initial_v: float = 3.7, chunk_size: int = 65536) -> DataFrame:
    """Full conditioning: temperature hold, SoC repair, gauge faults and the charging latch.

    Output keeps ``temp_c``, ``held``, ``repaired``, ``previous_soc`` and
    ``raw_soc`` for reporting, next to the conditioned columns.

    Rows that an earlier run has conditioned may come along, so that this one goes on from them. They bring its results as
    ``known_temperature`` and ``known_charging``, which are null for new rows.
    """
    temp_c = thermistor_celsius("temp_adc")
    in_range = temp_c.between(TEMP_LO, TEMP_HI)
    staged = repaired_soc(df).withColumn("temp_c", temp_c)
    known_temperature, known_charging = (
        F.col(c) if c in df.columns else F.lit(None) for c in ("known_temperature", "known_charging")
    )
    first = ordered_scan(
        staged,
        ["seq"],
        seq_chunk("seq", chunk_size),
        by_value=True,
        prev={"_prev_soc": F.col("soc"), "_prev_v": F.col("voltage")},
        last_valid={"_held_t": F.coalesce(known_temperature, F.when(in_range, temp_c))},
        keep_chunk=True,
    )
    delta = F.col("voltage") - F.col("_prev_v")
    edge = (
        F.when(known_charging.isNotNull(), known_charging)
        .when(F.col("_prev_v").isNull(), F.col("voltage") >= F.lit(initial_v))
        .when(delta >= F.lit(rise), F.lit(True))
        .when(delta <= F.lit(drop), F.lit(False))
    )
    prev_soc = F.coalesce(F.col("_prev_soc"), F.lit(0.0))
    fault = F.col("gauge_ok") & (
        (F.col("raw_soc") > 99)
        | (F.abs(F.col("raw_soc") - prev_soc) > F.lit(max_step))
        | ((F.col("raw_soc") == 0) & (F.col("voltage") > 3.0))
    )
    marked = reuse(
        first.withColumns(
            {
                "temperature": F.coalesce(F.col("_held_t"), F.lit(TEMP_SEED)),
                "held": ~in_range,
                "previous_soc": prev_soc,
                "gauge_fault": fault,
                "_edge": edge,
            }
        ).drop("_held_t", "_prev_soc", "_prev_v")
    )
    latched = ordered_scan(
        marked, ["seq"], None, by_value=True, repartition=False, last_valid={"is_charging": F.col("_edge")}
    )
    return latched.drop("_edge")


CONDITIONED_COLUMNS = ["device_id", "seq", "ts", "voltage", "soc", "temperature", "gauge_fault", "is_charging"]
