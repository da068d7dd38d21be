"""Detect skewed keys, which have too many rows for a single task.

Adaptive query execution handles skew in joins but not in windows, so the window operators split skewed keys
themselves. This requires extra shuffles, so they only do it for the keys detected here.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]

# A key is skewed if it reaches both this row count and this fraction of an average task's rows. The second
# threshold scales with the data, so ordinary keys still need only one shuffle as their histories grow.
LEAST_LARGE_KEY_ROWS = 50_000
LARGE_PART_OF_TASK = 0.5

# An input of this size is small enough for Spark to broadcast, so none of its keys can overload a task.
ONE_TASK_BYTES = 10 * 1024**2

# Spark config key that overrides all of the thresholds above with a fixed row count.
LARGE_KEY_ROWS = "spark.annalake.largeKeyRows"

# Expected number of sampled rows for a key right at the row count threshold.
ROWS_PER_ESTIMATE = 100

# Maximum number of keys to inline in a query plan. If more are skewed, all keys are treated as skewed.
MOST_LISTED_KEYS = 2_000

# Target number of narrow rows to sort per task when the task count is derived from the input size.
ROWS_PER_TASK = 500_000

# Flag column that records which branch of ``KeySkewProfile.in_one_shuffle`` processed a row.
LARGE_MARK = "_is_large"


@dataclass(frozen=True)
class KeySkewProfile:
    """Key columns and a predicate, ``is_large``, that matches the skewed keys (None if there are none).

    ``tasks`` is the partition count for running aggregates over the keys; None uses the session default.
    """

    columns: tuple[str, ...]
    is_large: Column | None
    tasks: int | None = None

    def with_tasks_for(self, rows: DataFrame) -> KeySkewProfile:
        """Return a copy with ``tasks`` scaled to the size of ``rows``, keeping the rows per task bounded."""
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return replace(self, tasks=max(parallelism, rows.count() // ROWS_PER_TASK + 1))

    def spread(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Repartition by the keys and ``extra_columns`` into ``tasks`` partitions; a no-op if ``tasks`` is unset."""
        return (
            rows.repartition(self.tasks, *self.columns, *extra_columns)
            if self.tasks
            else rows
        )

    def split(self, rows: DataFrame, small: Transform, large: Transform) -> DataFrame:
        """Apply ``small`` to the non-skewed keys and ``large`` to the skewed keys, then union the results."""
        if self.is_large is None:
            return small(rows)
        return small(rows.filter(~self.is_large)).unionByName(
            large(rows.filter(self.is_large))
        )

    def apart(
        self, pipeline: Callable[..., DataFrame], *inputs: DataFrame
    ) -> DataFrame:
        """Run ``pipeline(profile, *inputs)`` separately for non-skewed and skewed keys, then union the results.

        Splitting and unioning at every step would reshuffle the non-skewed keys each time. Keeping the
        branches separate throughout lets those keys reuse the partitioning from the first shuffle.
        """
        if self.is_large is None:
            return pipeline(self, *inputs)
        non_skewed_df = pipeline(
            replace(self, is_large=None),
            *(rows.filter(~self.is_large) for rows in inputs),
        )
        skewed_df = pipeline(
            replace(self, is_large=F.lit(True)),
            *(rows.filter(self.is_large) for rows in inputs),
        )
        return non_skewed_df.unionByName(skewed_df)

    def in_one_shuffle(self, rows: DataFrame, transform: Transform) -> DataFrame:
        """Apply a multi-step transform in which every step groups by these keys or a superset of them.

        Non-skewed keys are repartitioned once up front, and every step reuses that partitioning. Skewed keys
        rely on the steps' own shuffles, so the first step must reduce its rows map-side. Adds the
        ``LARGE_MARK`` column to the result.
        """
        return self.split(
            rows,
            small=lambda df: transform(df.repartition(*self.columns)).withColumn(
                LARGE_MARK, F.lit(False)
            ),
            large=lambda df: transform(df).withColumn(LARGE_MARK, F.lit(True)),
        )

    def by_mark(self) -> KeySkewProfile:
        """Return a profile that splits the output of ``in_one_shuffle`` on its ``LARGE_MARK`` column.

        Filtering on the flag lets the optimizer prune the other union branch and preserve the partitioning.
        """
        return (
            self
            if self.is_large is None
            else KeySkewProfile(self.columns, F.coalesce(LARGE_MARK, self.is_large))
        )


def detect_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> KeySkewProfile:
    """Detect skewed keys in ``rows``, which may be any cheap-to-scan DataFrame upstream of the actual input.

    Scans the key columns once and estimates row counts from a small sample. The estimate only affects how
    work is distributed; results are the same whichever keys are detected.
    """
    conf = rows.sparkSession.conf
    threshold_override = conf.get(LARGE_KEY_ROWS, None)
    if not threshold_override and fits_one_task(rows):
        return KeySkewProfile(tuple(keys), None)
    min_rows = int(threshold_override or LEAST_LARGE_KEY_ROWS)
    min_share = (
        0
        if threshold_override
        else LARGE_PART_OF_TASK / int(conf.get("spark.sql.shuffle.partitions"))
    )
    fraction = min(1.0, ROWS_PER_ESTIMATE / min_rows)

    hash_expr = f"xxhash64({', '.join(keys)})"
    counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .selectExpr(f"{hash_expr} AS key")
        .rollup("key")
        .count()
    )
    # The rollup's grand total has a null key, so it sorts first even when counts tie.
    top_keys = (
        counts.filter(f"count >= {min_rows * fraction}")
        .orderBy(F.desc("count"), "key")
        .take(MOST_LISTED_KEYS + 2)
    )
    skewed_hashes = sorted(
        key for key, count in top_keys[1:] if count >= top_keys[0]["count"] * min_share
    )
    if len(skewed_hashes) > MOST_LISTED_KEYS:
        return KeySkewProfile(tuple(keys), F.lit(True))
    hash_literals = ", ".join(f"{key}L" for key in skewed_hashes)
    return KeySkewProfile(
        tuple(keys),
        F.expr(f"{hash_expr} IN ({hash_literals})") if skewed_hashes else None,
    )


def split_keys_into_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    tasks: int | None = None,
) -> DataFrame:
    """Range-partition each key by ``order`` into task-sized ranges, numbered in that order by ``_stretch``.

    Boundaries follow the data distribution rather than fixed time intervals, so bursts are also spread
    evenly. Rows that tie on ``order`` are split further by their input partition ID.
    """
    tagged_df = rows.withColumn("_stretch", F.spark_partition_id())
    range_cols = [*keys, *order, "_stretch"]
    ranged_df = (
        tagged_df.repartitionByRange(tasks, *range_cols)
        if tasks
        else tagged_df.repartitionByRange(*range_cols)
    )
    return ranged_df.withColumn("_stretch", F.spark_partition_id())


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input is too small to justify an extra scan of its keys."""
    return _estimate_size_bytes(rows) <= ONE_TASK_BYTES


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is based on input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
