"""Numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(part: Column, whole: Column, places: int = 4) -> Column:
    """``part / whole`` rounded half-up to ``places`` decimals; NULL when ``whole`` is 0.

    Rounding is done in exact integer arithmetic,
    ``floor((2 * 10^places * part + whole) / (2 * whole)) / 10^places``, so a
    ratio that lies exactly on a tie always rounds up and nothing depends on
    how a double represents the quotient. Decimal(38, 0) operands keep the
    products exact for counts far beyond the range of a long.
    """
    scale = 10**places
    p = part.cast("decimal(38,0)")
    w = whole.cast("decimal(38,0)")
    numerator = p * F.lit(2 * scale).cast("decimal(38,0)") + w
    denominator = w * F.lit(2).cast("decimal(38,0)")
    # numerator - (numerator mod denominator) is a multiple of denominator,
    # so this division is exact: it is the floor of the quotient.
    scaled = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(whole > 0, scaled.cast("long").cast("double") / F.lit(float(scale)))
