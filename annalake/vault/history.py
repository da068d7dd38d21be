"""Build the version history of a satellite or link as a DataFrame, independently of storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import Years
from annalake.operators.combine import union_all
from annalake.operators.skew import LARGE_MARK, detect_skewed_keys
from annalake.operators.versions import (
    build_event_versions,
    drop_transient_versions,
    build_snapshot_versions,
    sparse_versions,
)
from annalake.vault.inputs import (
    TableInput,
    apply_preserving_clustering,
    build_input_from_feed,
)
from annalake.vault.model import LoadStrategy, VaultTable
from annalake.vault.staging import (
    with_effective_date,
    extract_observations,
    deduplicate_per_year,
)


def build_table_versions(
    table: VaultTable,
    table_input: TableInput,
    years: Years,
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Extend ``open_versions`` with the input for ``years``, using the table's load strategy."""
    skew_columns = [LARGE_MARK] if LARGE_MARK in table_input.rows.columns else []
    observations = extract_observations(table, table_input.rows, years, *skew_columns)
    if table.rule is LoadStrategy.SNAPSHOT:
        initial_versions = (
            None
            if open_versions is None
            else open_versions.withColumn("del_ind", F.lit(0))
        )
        snapshots = deduplicate_per_year(table, observations)
        return build_snapshot_versions(
            snapshots, initial_versions, table.identity, table.tracked, years
        ).filter("del_ind = 0")
    timeline = union_all(
        [with_effective_date(table, observations).drop("run_year"), open_versions]
    )
    if table.rule is LoadStrategy.EVENTS:
        return build_event_versions(
            timeline,
            table_input.keys or detect_skewed_keys(observations, table.identity),
            table.tracked,
            table.ties,
        )
    return apply_preserving_clustering(
        table,
        table_input,
        timeline,
        partial(sparse_versions, keys=table.identity, tracked=table.tracked),
    )


def build_history_from_feed(
    spark: SparkSession, source: str, years: Years, table: VaultTable
) -> DataFrame:
    """Return the table's history for ``years`` by business key, without persisting anything."""
    versions = build_table_versions(
        table,
        build_input_from_feed(table, table.feed.read(spark, source, years), years),
        years,
    )
    return drop_transient_versions(versions).select(
        *table.identity, *table.tracked, "eff_dt", "exp_dt"
    )
