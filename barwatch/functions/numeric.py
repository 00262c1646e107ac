"""Column helpers for numbers: missing values, rounding, safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes SQL NULL, so aggregates skip it the way pandas skips NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite(col: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_half_away(col: Column | str, places: int) -> Column:
    """Round half away from zero, the rule used for published prices and scores."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
