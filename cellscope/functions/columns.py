"""Scalar column rules shared by the jobs, all built from JVM-side functions.

Every rule here is a ``Column`` expression, so it stays inside whole-stage
code generation and is evaluated by Spark, never by Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rated charge current (mA) and capacity (mAh) behind the fallback SoC slope:
# (500 / 2000) * (100 / 3600) = 0.006944... % per second.
RATED_MA = 500.0
CAPACITY_MAH = 2000.0


def rated_slope(rated_ma: float = RATED_MA, capacity_mah: float = CAPACITY_MAH) -> float:
    """SoC change per second, in %, at the rated current."""
    return (rated_ma / capacity_mah) * (100.0 / 3600.0)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cap_above(c, upper: float) -> Column:
    """Cap from above only; NULL stays NULL (``least`` would turn NULL into the cap)."""
    c = col(c)
    return F.when(c > F.lit(upper), F.lit(upper)).otherwise(c)


def finite_or_null(c) -> Column:
    """Turn NaN and +/-infinity into NULL."""
    c = col(c)
    # Spark sorts NaN above infinity.
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def step_rate(change, interval) -> Column:
    """Change per second with the forecaster's rules.

    0 when the change is NULL or exactly 0 (first row, missing value, 0/0);
    NULL when the interval is 0 and the change is not (an infinite rate).
    """
    change, interval = col(change), col(interval)
    return F.when(change.isNull() | (change == 0), F.lit(0.0)).otherwise(F.try_divide(change, interval))


def regime(current) -> Column:
    """'charging' for positive current, 'discharging' for negative, else NULL."""
    current = col(current)
    return F.when(current > 0, F.lit("charging")).when(current < 0, F.lit("discharging"))


def duration_text(seconds) -> Column:
    """Seconds as ``"{h}h {m}m"`` by floor division; hours never wrap, -60 s gives ``-1h 59m``."""
    s = col(seconds)
    h = F.floor(s / 3600)
    m = F.floor((s - h * 3600) / 60)
    return F.when(s.isNotNull(), F.concat(h.cast("string"), F.lit("h "), m.cast("string"), F.lit("m")))


def soc_from_voltage(voltage, empty_v: float = 3.0, full_v: float = 4.2) -> Column:
    """Linear SoC estimate from cell voltage: 0 at or below ``empty_v``, 100 at or above ``full_v``."""
    v = col(voltage)
    return (
        F.when(v <= F.lit(empty_v), F.lit(0.0))
        .when(v >= F.lit(full_v), F.lit(100.0))
        .otherwise((v - F.lit(empty_v)) / F.lit(full_v - empty_v) * F.lit(100.0))
    )


def thermistor_celsius(adc) -> Column:
    """12-bit thermistor count to degrees C: (count * 3.3 / 4095 - 0.5) * 100."""
    return (col(adc).cast("double") * F.lit(3.3) / F.lit(4095.0) - F.lit(0.5)) * F.lit(100.0)


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds, to the microsecond."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1e6)


def _plain_text(v: Column, places: int) -> Column:
    """The text of a value below a billion units that is clearly off a tie, by whole numbers alone; NULL for others."""
    scale = 10 ** places
    units = F.abs(v) * F.lit(float(scale))
    clear = (units < 1e9) & (F.abs(units - F.floor(units) - 0.5) > 1e-6)
    whole = F.floor(units + 0.5)
    sign = F.when((v < 0) & (whole > 0), F.lit("-")).otherwise(F.lit(""))
    digits = F.lpad((whole % scale).cast("string"), places, "0")
    return F.when(clear, F.concat(sign, F.floor(whole / scale).cast("string"), F.lit("."), digits))


def _decimal_of_shortest(v: Column) -> Column:
    return v.cast("string").try_cast("decimal(38,18)")


def _fixed_from(v: Column, dec: Column, places: int) -> Column:
    scale = 10 ** places
    # A remainder keeps all decimals, where a product would round some away.
    unit = Decimal(1).scaleb(-places)
    tie = F.abs(dec) % F.lit(unit) == F.lit(unit / 2)
    # Sign of (v * 2 * scale - (2k + 1)) computed without rounding error.
    m = float(2 * scale)
    t = v * F.lit(m)
    odd = (dec * F.lit(2 * scale)).cast("double")
    c = v * F.lit(134217729.0)
    hi = c - (c - v)
    lo = v - hi
    err = (t - odd) + ((hi * F.lit(m) - t) + lo * F.lit(m))
    half = F.lit(0.5 / scale).cast("decimal(38,18)")
    away = F.when(dec >= 0, half).otherwise(-half)
    at_tie = F.when(err > 0, dec + half).when(err < 0, dec - half).otherwise(dec + away)
    rounded = F.when(tie, at_tie).otherwise(F.round(dec, places))
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, rounded.cast(f"decimal(38,{places})").cast("string"))


def fixed_text(value, places: int) -> Column:
    """``value`` as text with exactly ``places`` decimals, correctly rounded.

    The rounding follows the double's exact binary value, with exact ties away
    from zero, so 1.005 (stored just below 1.005) gives ``1.00`` and 0.125
    gives ``0.13``.  The shortest round-trip decimal of the double decides
    every case except an apparent tie; there, an error-free product
    (Veltkamp splitting) tells on which side of the tie the double lies.
    NULL and non-finite values give NULL.
    """
    v = col(value)
    return F.coalesce(_plain_text(v, places), _fixed_from(v, _decimal_of_shortest(v), places))


def with_fixed_text(df, specs: dict):
    """Add ``{out: (column, places)}`` texts as ``fixed_text`` does, in three projections.

    Most values need whole numbers only. The decimal of each other value is computed once, in a
    projection of its own, which keeps the generated code small when several values are formatted.
    """
    plain = df.withColumns({f"_plain_{out}": _plain_text(col(c), places) for out, (c, places) in specs.items()})
    staged = plain.withColumns(
        {f"_dec_{out}": F.when(F.col(f"_plain_{out}").isNull(), _decimal_of_shortest(col(c))) for out, (c, _) in specs.items()}
    )
    return staged.withColumns(
        {
            out: F.coalesce(F.col(f"_plain_{out}"), _fixed_from(col(c), F.col(f"_dec_{out}"), places))
            for out, (c, places) in specs.items()
        }
    ).drop(*[f"_{kind}_{out}" for kind in ("plain", "dec") for out in specs])
