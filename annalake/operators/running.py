"""Skew-safe running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from annalake.operators.combine import union_all
from annalake.operators.skew import (
    KeySkewProfile,
    split_keys_into_ranges,
    detect_skewed_keys,
)
from annalake.session import materialize

Aggregate = Callable[[str], Column]


def with_running_aggregates(
    rows: DataFrame,
    keys: KeySkewProfile | Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
    include_current: bool = True,
) -> DataFrame:
    """Replace each column named in ``aggregates`` with its running ``sum``, ``min`` or ``max`` per key.

    Equivalent to a window partitioned by ``keys``, but no single task processes an entire skewed key. Skewed
    keys are range-partitioned, each range is aggregated, and the aggregate of all preceding ranges is prepended
    to each range as a seed row. If ``keys`` are plain column names, ``rows`` is materialized to detect skew.
    """

    def accumulate(df: DataFrame, window: WindowSpec, inclusive: bool) -> DataFrame:
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return df.withColumns(
            {
                column: aggregate(column).over(frame)
                for column, aggregate in aggregates.items()
            }
        )

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return accumulate(
            keys.spread(df),
            Window.partitionBy(*keys.columns).orderBy(*order),
            include_current,
        )

    def aggregate_by_range(skewed_df: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so materialize to keep them consistent across the two reads below.
        ranged_df = materialize(
            split_keys_into_ranges(skewed_df, keys.columns, order, keys.tasks)
        )
        by_range = ranged_df.groupBy(*keys.columns, "_stretch")
        totals = by_range.agg(
            *(
                aggregate(column).alias(column)
                for column, aggregate in aggregates.items()
            )
        )
        seed_rows = accumulate(
            totals,
            Window.partitionBy(*keys.columns).orderBy("_stretch"),
            inclusive=False,
        )
        seeded_df = keys.spread(
            union_all([ranged_df, seed_rows.withColumn("_opening", F.lit(True))]),
            "_stretch",
        )
        window = Window.partitionBy(*keys.columns, "_stretch").orderBy(
            F.desc_nulls_last("_opening"), *order
        )
        return (
            accumulate(seeded_df, window, include_current)
            .filter("_opening IS NULL")
            .drop("_stretch", "_opening")
        )

    if not isinstance(keys, KeySkewProfile):
        rows = materialize(rows)
        keys = detect_skewed_keys(rows, keys)
    return keys.split(rows, small=aggregate_by_key, large=aggregate_by_range)
