"""Surrogate keys and change detection hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: str) -> Column:
    """Return a deterministic, non-null MD5 hex digest of the column values.

    Values are length-prefixed and nulls are encoded with a sentinel, so ("a|", "b") differs from
    ("a", "|b") and null differs from an empty string. Hash keys need no lookup, so tables that share a key
    can be loaded independently.
    """
    cast_exprs = [f"CAST({column} AS STRING)" for column in columns]
    encoded_values = ", ".join(
        f"coalesce(concat(length({expr}), ':', {expr}), '~')" for expr in cast_exprs
    )
    return F.expr(f"md5(concat_ws('|', {encoded_values}))")
