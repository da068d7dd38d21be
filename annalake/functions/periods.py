"""Parsers for billing period strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches only YYYY-MM or YYYYMM. At most two million strings match, which bounds the size of every period table.
VALID_PERIOD = r"\A[0-9]{4}-?[0-9]{2}\z"


def period_month(period: str = "billing_period") -> Column:
    """Parse the period as a YYYYMM integer, or null if malformed. The month is not validated."""
    return F.expr(
        f"CASE WHEN {period} RLIKE r'{VALID_PERIOD}' THEN try_cast(replace({period}, '-') AS INT) END"
    )


def period_year(period: str = "billing_period") -> Column:
    """Return the period's year, or null if the period is malformed."""
    return F.expr(
        f"CASE WHEN {period} RLIKE r'{VALID_PERIOD}' THEN try_cast(left({period}, 4) AS INT) END"
    )


def intended_month(period: str = "billing_period") -> Column:
    """Leniently parse the period as a valid calendar month (YYYYMM), or null if none can be inferred.

    Accepts YYYY/MM, YYYY-MM-DD and MM.YYYY in addition to the standard formats, and trims surrounding spaces.
    """
    normalized = F.regexp_replace(
        F.trim(period), r"\A([0-9]{2})\.([0-9]{4})\z", "$2-$1"
    )
    pattern = r"\A([0-9]{4})[-/]?(0[1-9]|1[0-2])(-[0-9]{2})?\z"
    return F.concat(
        F.regexp_extract(normalized, pattern, 1),
        F.regexp_extract(normalized, pattern, 2),
    ).try_cast("int")
