"""Row-level comparison of two warehouses, to validate a migration or see what a reload changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.functions.keys import digest
from annalake.mart.loads import MART_TABLES
from annalake.operators.combine import union_with_label
from annalake.plans.summaries import read_table
from annalake.sources.tables import MissingTableError, Warehouse


def compare_tables(ours: Warehouse, theirs: Warehouse) -> DataFrame:
    """Run ``count_row_differences`` for each ``table`` in both warehouses, ignoring the mart's load timestamps.

    The ``theirs`` folder may also contain plain exports from another system, each named ``<table>.parquet``.
    """
    diffs_by_table = {}
    for name in ours.table_names():
        their_df = _read_table_or_export(theirs, name)
        if their_df is not None:
            ignored_columns = ["load_dttm"] if name in MART_TABLES else []
            diffs_by_table[name] = count_row_differences(
                read_table(ours, name).drop(*ignored_columns), their_df
            )
    if not diffs_by_table:
        raise MissingTableError(
            f"{ours.root.url} and {theirs.root.url} have no table in common"
        )
    return union_with_label("table", diffs_by_table)


def count_row_differences(our_df: DataFrame, their_df: DataFrame) -> DataFrame:
    """Return one row with the row counts ``in_both``, ``only_ours`` and ``only_theirs``, including duplicates.

    Values in ``their_df`` are cast to the types of ``our_df``. Columns missing from ``their_df``, such as surrogate
    keys omitted from an export, are listed in ``not_compared``. Only a hash of each row is shuffled.
    """
    common_dtypes = {
        column: dtype for column, dtype in our_df.dtypes if column in their_df.columns
    }
    if not common_dtypes:
        raise ValueError(
            f"{our_df.columns} and {their_df.columns} have no column in common"
        )
    row_hash = digest(
        *(f"CAST({column} AS {dtype})" for column, dtype in common_dtypes.items())
    ).alias("content")
    return (
        union_with_label(
            "side",
            {"ours": our_df.select(row_hash), "theirs": their_df.select(row_hash)},
        )
        .groupBy("content")
        .agg(
            F.expr("count_if(side = 'ours') AS ours"),
            F.expr("count_if(side = 'theirs') AS theirs"),
        )
        .agg(
            F.expr("coalesce(sum(least(ours, theirs)), 0) AS in_both"),
            F.expr("coalesce(sum(greatest(ours - theirs, 0)), 0) AS only_ours"),
            F.expr("coalesce(sum(greatest(theirs - ours, 0)), 0) AS only_theirs"),
        )
        .withColumn(
            "not_compared",
            F.lit(
                ",".join(
                    column for column in our_df.columns if column not in common_dtypes
                )
            ),
        )
    )


def _read_table_or_export(warehouse: Warehouse, name: str) -> DataFrame | None:
    if warehouse.table(name).exists:
        return read_table(warehouse, name)
    if warehouse.root.has(f"{name}.parquet"):
        return warehouse.spark.read.parquet(f"{warehouse.root.url}/{name}.parquet")
    return None
