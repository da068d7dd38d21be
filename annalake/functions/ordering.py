"""Aggregate expressions for selecting the top row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_struct(columns: Sequence[str], nulls_greatest: bool) -> Column:
    """Return the maximum struct of ``columns`` per group, comparing fields in the given order."""
    fields = [
        f"{column} IS NULL AS {column}_is_null, {column}" if nulls_greatest else column
        for column in columns
    ]
    return F.expr(f"max(struct({', '.join(fields)}))")
