"""Merge-on-read for tables that are updated by appending change records instead of rewriting data files.

The partition column ``ENTRY_KIND_COLUMN`` keeps change records in separate directories. They are few relative to
the base rows, so adaptive query execution can usually broadcast them and avoid shuffling the base rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.functions.calendar import OPEN_YEAR
from annalake.operators.combine import null_safe_join, null_safe_anti_join
from annalake.operators.duplicates import first_per_key

ENTRY_KIND_COLUMN = "entry_kind"

# Entry kinds: base row, end-date update for a version, upsert and delete (tombstone).
ROW, END, REPLACEMENT, REMOVAL = range(4)


def with_ends(
    versions: DataFrame, ends: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """End-date versions, taking ``exp_dt`` from the last run that closed them and ``end_year`` from the first."""
    if ends is None:
        return versions.withColumn("end_year", F.lit(OPEN_YEAR))
    end_dates_df = ends.groupBy(*keys).agg(
        F.expr("max(exp_dt) AS _end"), F.expr("min(run_year) AS end_year")
    )
    end_cols = {
        "exp_dt": F.coalesce("_end", "exp_dt"),
        "end_year": F.coalesce("end_year", F.lit(OPEN_YEAR)),
    }
    return (
        null_safe_join(versions, end_dates_df, keys, "left")
        .withColumns(end_cols)
        .drop("_end")
    )


def with_latest(
    rows: DataFrame, changes: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Apply the latest change per key by ``write``. Within a write, an upsert takes precedence over a delete."""
    if changes is None:
        return rows
    upserts_df = first_per_key(
        changes, keys, [F.desc("write"), ENTRY_KIND_COLUMN]
    ).filter(F.col(ENTRY_KIND_COLUMN) == REPLACEMENT)
    return null_safe_anti_join(rows, changes, keys).unionByName(
        upserts_df.select(*rows.columns)
    )


# Merge functions for change records, keyed by the rule name stored in a table's commits.
MERGE_RULES = {"ends": with_ends, "latest": with_latest}
