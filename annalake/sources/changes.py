"""Row-level upserts and deletes for tables partitioned by ``run_year``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.operators.combine import union_all
from annalake.sources.amendments import ENTRY_KIND_COLUMN, REMOVAL, REPLACEMENT
from annalake.sources.tables import StoredTable

# A partition is compacted (rewritten with its changes merged) once it spans more than this many directories.
FOLDERS_PER_COMPACTION = 64


def collect_run_years(df: DataFrame) -> list[int]:
    """Return the sorted distinct ``run_year`` values. Safe to collect, as there is only one per partition."""
    return sorted(row.run_year for row in df.select("run_year").distinct().collect())


def filter_from_earliest_year(
    stored_df: DataFrame, batch_df: DataFrame, time_expr: str
) -> DataFrame:
    """Filter ``stored_df`` to partitions in or after the batch's earliest year. An empty batch returns no rows."""
    return stored_df.filter(
        F.col("run_year")
        >= F.lit(batch_df.selectExpr(f"year(min({time_expr}))").first()[0])
    )


def upsert(
    table: StoredTable,
    keys: Sequence[str],
    updates_df: DataFrame,
    stale: DataFrame | None = None,
) -> None:
    """Upsert ``updates_df`` by key and delete the ``stale`` rows in a single commit.

    Only these rows are written, as change records in their respective partitions. A row that moves to another
    partition must therefore also be passed in ``stale`` to delete it from the old one.
    """
    if not table.exists:
        table.overwrite(updates_df, "run_year")
        return
    table.compact("run_year", FOLDERS_PER_COMPACTION)
    merge_keys = list(dict.fromkeys([*keys, "run_year"]))
    deletes_df = (
        None
        if stale is None
        else stale.select(*merge_keys, F.lit(REMOVAL).alias(ENTRY_KIND_COLUMN))
    )
    table.amend(
        union_all(
            [updates_df.withColumn(ENTRY_KIND_COLUMN, F.lit(REPLACEMENT)), deletes_df]
        ),
        "latest",
        merge_keys,
    )
