"""Number and time formatting that reads like Python's ``str()`` output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(x: Column) -> Column:
    """Shortest decimal form of a float, without an exponent: 29.5, 30.0, 0.0005."""
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e16))
    return F.when(x.isNull(), F.lit(None)).when(
        whole, F.concat(F.format_string("%d", x.cast("bigint")), F.lit(".0"))
    ).when(
        x.cast("string").contains("E") & (F.abs(x) < F.lit(1e16)),
        F.regexp_replace(x.cast("string").try_cast("decimal(38,20)").cast("string"), "0+$", ""),
    ).otherwise(x.cast("string"))


def bound_text(x: Column) -> Column:
    """A rule bound: whole numbers without a decimal point (30), others as floats."""
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e16))
    return F.when(whole, F.format_string("%d", x.cast("bigint"))).otherwise(float_text(x))


def percent_text(x: Column) -> Column:
    """One decimal, rounding half to even on the binary value like ``%.1f``."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def iso_utc(ts: Column) -> Column:
    """ISO-8601 with ``+00:00``; microseconds only when non-zero."""
    micros = F.unix_micros(ts) % F.lit(1000000)
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("+00:00"))
