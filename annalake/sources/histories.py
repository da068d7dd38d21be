"""Partition layouts for SCD Type 2 history tables, designed so that a run writes little beyond its own years.

Tables with few keys and mostly closed versions are partitioned by ``end_year``, the year of the run that closed
a version; open versions share the ``OPEN_YEAR`` partition. A run overwrites the open partition and those of its
own years, and never rewrites earlier closed history (``write_versions``).

Bills, payments and tickets rarely change, so open versions make up nearly the whole table. These tables are
partitioned by ``run_year``, the year in which a version became effective. A run appends its new versions and a
change record for each end date, which are merged on read (``write_version_changes``).

Both layouts expose ``end_year`` to readers, and a rerun replaces the output of the previous attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.functions.calendar import OPEN_END, OPEN_YEAR, Years, closing_year
from annalake.sources.amendments import END, ENTRY_KIND_COLUMN, ROW
from annalake.sources.tables import StoredTable


def read_versions_open_before(
    table: StoredTable, years: Years, start_col: str = "eff_dt", end_col: str = "exp_dt"
) -> DataFrame | None:
    """Return the versions open at the start of ``years`` without their end-date columns, or None for a new table."""
    stored_df = read_versions_started_before(table, years, start_col)
    return (
        None
        if stored_df is None
        else stored_df.filter(f"end_year >= {years.first}").drop(end_col, "end_year")
    )


def read_versions_started_before(
    table: StoredTable, years: Years, start_col: str = "eff_dt"
) -> DataFrame | None:
    """Return the versions that became effective before ``years``, or None for a new table."""
    stored_df = table.read_if_exists()
    return (
        None
        if stored_df is None
        else stored_df.filter(
            f"{start_year_expr(stored_df, start_col)} < {years.first}"
        ).drop("run_year")
    )


def start_year_expr(versions_df: DataFrame, start_col: str = "eff_dt") -> str:
    """Return a SQL expression for a version's start year, preferring ``run_year`` to allow partition pruning."""
    return "run_year" if "run_year" in versions_df.columns else f"year({start_col})"


def write_versions(
    table: StoredTable, versions_df: DataFrame, years: Years, end_col: str = "exp_dt"
) -> None:
    """Write the versions that a run closed and all versions still open, overwriting their partitions."""
    table.replace_partitions(
        versions_df.withColumn("end_year", closing_year(end_col)),
        "end_year",
        [*years, OPEN_YEAR],
    )


def write_version_changes(
    table: StoredTable, versions_df: DataFrame, years: Years, version_key: Sequence[str]
) -> None:
    """Write the versions that start in ``years``, plus end-date records for any version closed in those years.

    The ``ends`` column is an array of end timestamps; ``OPEN_END`` sentinel values in it are ignored.
    """
    new_version_expr = f"if(year(eff_dt) >= {years.first}, array({OPEN_END}), array())"
    entries_df = versions_df.withColumn(
        "exp_dt",
        F.expr(f"explode(concat({new_version_expr}, array_remove(ends, {OPEN_END})))"),
    )
    is_base_row = F.expr(f"exp_dt = {OPEN_END}")
    partition_cols = {
        ENTRY_KIND_COLUMN: F.when(is_base_row, ROW).otherwise(END),
        "run_year": F.when(is_base_row, F.year("eff_dt")).otherwise(
            closing_year("exp_dt")
        ),
    }
    table.amend(
        entries_df.drop("ends").withColumns(partition_cols),
        "ends",
        version_key,
        replacing=years,
    )
