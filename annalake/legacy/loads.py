"""Table loads that use the legacy rules. Table names and columns match those of the standard loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.functions.calendar import Years
from annalake.legacy import rules
from annalake.ods.loads import ods_name
from annalake.ods.master import (
    VALIDITY_COLUMNS_FROM_STORED,
    VALIDITY_COLUMNS_TO_STORED,
    build_master_versions,
)
from annalake.operators.combine import null_safe_semi_join
from annalake.operators.duplicates import first_per_key
from annalake.operators.skew import detect_skewed_keys
from annalake.session import materialize
from annalake.sources import histories
from annalake.sources.feeds import MASTER
from annalake.sources.tables import StoredTable, Warehouse
from annalake.vault import loads as vault
from annalake.vault.inputs import ReadInput
from annalake.vault.model import LoadStrategy, VaultTable
from annalake.vault.staging import (
    with_effective_date,
    to_stored_schema,
    extract_observations,
)


def load_master(warehouse: Warehouse, years: Years, source: str) -> None:
    """Merge the extracts for ``years`` into the stored master history, duplicating its tombstones."""
    table = warehouse.table(ods_name(MASTER))
    open_df = histories.read_versions_open_before(table, years, "eff_dttm", "exp_dttm")
    if open_df is not None:
        # Keep only each subscriber's earliest open tombstone; the duplicates are regenerated from it.
        open_df = first_per_key(
            open_df.withColumnsRenamed(VALIDITY_COLUMNS_FROM_STORED),
            ["user_id"],
            ["eff_dt"],
        )
    versions_df = build_master_versions(
        MASTER.read(warehouse.spark, source), years, open_df
    )
    history_df = rules.duplicate_tombstones(versions_df, years.last)
    histories.write_versions(
        table,
        history_df.withColumnsRenamed(VALIDITY_COLUMNS_TO_STORED),
        years,
        "exp_dttm",
    )


def load_table(
    warehouse: Warehouse, years: Years, table: VaultTable, read_input: ReadInput
) -> None:
    """Load ``years`` into one vault table; ``read_input`` must include rows flagged as duplicates."""
    if table.rule is LoadStrategy.MIRROR:
        vault.load_table(warehouse, years, table, read_input)
        return
    target = warehouse.table(table.name)
    df = read_input(warehouse, table, years).rows
    if table.starts_at:
        existing_df = vault.read_keys_from_other_years(target, table, years)
        versions_df = rules.get_appendable_versions(
            table, extract_observations(table, df, years), existing_df
        )
        target.replace_partitions(
            to_stored_schema(table, versions_df, "exp_dt", "run_year"),
            "run_year",
            years,
        )
    elif table.rule is LoadStrategy.SNAPSHOT:
        # Each run updates the end dates of all keys missing from its batch, so the whole table is overwritten.
        history_df = build_yearly_history(
            table, df, years, histories.read_versions_started_before(target, years)
        )
        target.overwrite(
            to_stored_schema(table, history_df, "exp_dt", "end_year"), "end_year"
        )
    elif table.rule is LoadStrategy.YEARLY:
        _upsert_history(target, table, df, years)
    else:
        staged_df = extract_observations(table, df, years)
        if table.keys_recur:
            existing_df = vault.read_keys_from_other_years(target, table, years)
            staged_df = rules.first_batch_for_new_keys(
                staged_df, detect_skewed_keys(staged_df, table.identity), existing_df
            )
        if table.rule is LoadStrategy.FIXED_TERM or not table.partners:
            staged_df = staged_df.distinct()
        vault.write_new_keys(
            target, table, with_effective_date(table, staged_df), years
        )


def _upsert_history(
    target: StoredTable, table: VaultTable, df: DataFrame, years: Years
) -> None:
    """Recompute history only for keys present in the batches, and upsert their new rows and changed end dates."""
    existing_df = histories.read_versions_started_before(target, years)
    if existing_df is not None:
        existing_df = materialize(
            null_safe_semi_join(
                existing_df, extract_observations(table, df, years), table.identity
            )
        )
    end_dates = F.expr(
        "transform(closed_in, year -> make_timestamp_ntz(year - 1, 12, 31, 23, 59, 59))"
    )
    history_df = to_stored_schema(
        table,
        build_yearly_history(table, df, years, existing_df).withColumn(
            "ends", end_dates
        ),
        "exp_dt",
        "ends",
    )
    state_columns = ["hashsum"] if table.attributes else table.tracked
    histories.write_version_changes(
        target, history_df, years, [*table.identity, *state_columns, "eff_dt"]
    )


def build_yearly_history(
    table: VaultTable, df: DataFrame, years: Years, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build a yearly satellite or link from feed rows. Master values are effective from their version's start."""
    since_expr = "year(eff_dt)" if table.feed is MASTER else "run_year"
    return rules.merge_yearly_history(
        table,
        extract_observations(table, df, years, f"{since_expr} AS since"),
        years,
        existing_df,
    )
