"""Null-safe ratios with explicit rounding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, places: int) -> Column:
    """Half-up rounding (Spark's round) of a decimal or double column."""
    return F.round(_col(c), places)


def ratio(num, den, places: int, scale: float | int | None = None, to: str | None = "double") -> Column:
    """round(num * scale / den, places); null when the divisor is null or zero.

    Decimal inputs stay decimal until the final cast, so money ratios round
    on exact values.  ``to`` names the output type (None keeps Spark's)."""
    n = _col(num)
    d = _col(den)
    if scale is not None:
        n = n * F.lit(scale)
    value = F.round(F.try_divide(n, F.when(d != 0, d)), places)
    return value.cast(to) if to else value
