"""Arithmetic helpers that never throw on a zero divisor under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Double division; null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct_change_or_null(current: Column, previous: Column) -> Column:
    """``(current - previous) * 100 / previous``; null without a previous value or when it is 0."""
    return safe_divide((current - previous) * F.lit(100.0), previous)


def pct_change_signed(current: Column, previous: Column) -> Column:
    """Percent change where a zero base gives an infinite change.

    ``(current - previous) * 100 / previous``; null without a previous value;
    when the previous value is 0: +Infinity for a rise, -Infinity for a fall,
    null when both are 0.
    """
    diff = current - previous
    return (
        F.when(previous.isNull() | current.isNull(), F.lit(None).cast("double"))
        .when(
            previous == 0,
            F.when(diff > 0, F.lit(float("inf")))
            .when(diff < 0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")),
        )
        .otherwise(diff * F.lit(100.0) / previous)
    )


def is_finite(c: Column) -> Column:
    """True for a value that is neither infinite nor NaN; null for null."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
