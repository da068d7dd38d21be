"""Prefilter a large table to the few join keys it shares with another table, without shuffling its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.operators.skew import fits_one_task
from annalake.session import materialize

# Maximum number of key hashes to broadcast. If more keys are shared, the prefilter is skipped.
MOST_SHARED_KEYS = 1_000_000


def prefilter_by_key_hash(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose keys have a null-safe match in ``other_df``.

    Only key hashes are shuffled. False positives are possible, so the caller must still compare the actual keys.
    """
    if fits_one_task(rows):
        return rows
    hash_expr = f"xxhash64({', '.join(keys)})"
    hashes = rows.selectExpr(f"{hash_expr} AS _shared", "1 AS _side").union(
        other_df.selectExpr(hash_expr, "2")
    )
    side_bitmasks = hashes.groupBy("_shared").agg(F.expr("bit_or(_side) AS _sides"))
    shared_hashes = materialize(side_bitmasks.filter("_sides = 3").drop("_sides"))
    if shared_hashes.count() > MOST_SHARED_KEYS:
        return rows
    return rows.join(
        F.broadcast(shared_hashes), F.expr(f"{hash_expr} = _shared"), "left_semi"
    )
