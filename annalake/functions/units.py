"""Exact conversion of monetary amounts and data volumes to data mart units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIBIBYTE = 1024**3


def sum_money(amount: str) -> Column:
    """Sum ``amount`` in roubles, returning 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38, 2))")


def to_thousands(roubles: str) -> Column:
    """Convert roubles (scale 2) to thousands of roubles (scale 5) without loss of precision."""
    return F.expr(f"CAST({roubles} * 0.001BD AS DECIMAL(38, 5))")


def bytes_to_gib(byte_count: str) -> Column:
    """Convert bytes to GiB, rounding once to 12 decimal places with ties away from zero.

    Spark reduces the scale when dividing a high-precision decimal, so the whole GiB are computed first
    and decimal division is applied only to the remainder, which fits a lower precision.
    """
    whole_gib = f"CAST({byte_count} DIV {GIBIBYTE} AS DECIMAL(20, 0))"
    fractional_gib = (
        f"round(CAST({byte_count} % {GIBIBYTE} AS DECIMAL(20, 10)) / {GIBIBYTE}BD, 12)"
    )
    return F.expr(f"CAST({whole_gib} + {fractional_gib} AS DECIMAL(38, 12))")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )
