"""Incremental loads that merge a run's rows into the stored hubs, satellites and links.

Each load accepts any number of consecutive years and produces the same table as one run per year.
Append-only tables are partitioned by ``run_year``, so a run writes only its new keys. SCD2 tables
use the storage layout described in ``annalake.sources.histories``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.functions.calendar import (
    OPEN_END,
    Years,
    closing_year,
    open_end,
    year_end,
)
from annalake.functions.periods import period_month
from annalake.operators.combine import union_all
from annalake.operators.duplicates import first_per_key
from annalake.operators.sieve import prefilter_by_key_hash
from annalake.operators.versions import drop_transient_versions
from annalake.sources import histories
from annalake.sources.tables import StoredTable, Warehouse
from annalake.vault.history import build_table_versions
from annalake.vault.inputs import ReadInput, TableInput, apply_preserving_clustering
from annalake.vault.model import HUB_BY_ENTITY, LoadStrategy, VaultTable
from annalake.vault.staging import (
    content_columns,
    with_effective_date,
    to_stored_schema,
    extract_observations,
    deduplicate_per_year,
    with_derived_columns,
)

REJECTED_PERIODS = "rejected_billing_periods"

# Set to "true" to fail the run on an unparseable billing period instead of quarantining it.
STRICT_PERIODS = "spark.annalake.strictPeriods"


class UnreadablePeriodError(ValueError):
    """Raised when a billing period cannot be parsed and ``STRICT_PERIODS`` is enabled."""


def load_table(
    warehouse: Warehouse, years: Years, table: VaultTable, read_input: ReadInput
) -> None:
    """Load ``years`` into a table using its load strategy."""
    target = warehouse.table(table.name)
    if (
        table.rule is LoadStrategy.KEY_PART
        and warehouse.table(HUB_BY_ENTITY[table.owner].name).is_written
    ):
        # Reuse the new keys that this run has already loaded into the hub.
        new_keys_df = warehouse.read(HUB_BY_ENTITY[table.owner].name).filter(
            years.include("run_year")
        )
        write_new_keys(target, table, new_keys_df, years)
        return
    table_input = read_input(warehouse, table, years)
    if table.rule is LoadStrategy.MIRROR:
        _mirror_master(target, table, table_input.rows, years)
    elif table.grows_only:
        _append_first_seen(target, table, table_input, years)
    elif table.rule is LoadStrategy.YEARLY:
        _amend_versions(target, table, table_input, years)
    else:
        _merge_versions(target, table, table_input, years)


def load_rejected_periods(
    warehouse: Warehouse, years: Years, table: VaultTable, read_input: ReadInput
) -> None:
    """Quarantine the unparseable billing periods in the input of ``table``, with a row count for each.

    With ``STRICT_PERIODS``, any non-null unparseable period fails this load. The run then stops before the mart,
    and can be resumed without the setting.
    """
    invalid_df = read_input(warehouse, table, years).rows.filter(
        period_month().isNull()
    )
    rejected_df = invalid_df.groupBy("billing_period", "run_year").agg(
        F.expr("count(*) AS row_count")
    )
    if warehouse.spark.conf.get(STRICT_PERIODS, "false").lower() == "true":
        first_reject = (
            rejected_df.dropna(subset="billing_period")
            .orderBy("run_year", "billing_period")
            .first()
        )
        if first_reject is not None:
            raise UnreadablePeriodError(
                f"cannot read the billing period {first_reject.billing_period!r} of {first_reject.run_year}"
            )
    warehouse.table(REJECTED_PERIODS).replace_partitions(rejected_df, "run_year", years)


def read_vault(warehouse: Warehouse, table: VaultTable) -> DataFrame:
    """Read a vault table for consumers, dropping transient versions and partition columns."""
    df = warehouse.read(table.name).drop("run_year", "end_year")
    return df if table.rule is LoadStrategy.HUB else drop_transient_versions(df)


def read_versions(
    warehouse: Warehouse, table: VaultTable, *lineage_cols: str
) -> DataFrame:
    """Read the business key, tracked columns, ``lineage_cols`` and validity interval of a satellite or link."""
    return read_vault(warehouse, table).select(
        *table.identity, *table.tracked, *lineage_cols, "eff_dt", "exp_dt"
    )


def read_keys_from_other_years(
    target: StoredTable, table: VaultTable, years: Years
) -> DataFrame | None:
    """Return stored rows outside ``years``, or None if the table does not exist or its keys cannot recur."""
    existing_df = target.read_if_exists() if table.keys_recur else None
    return (
        None if existing_df is None else existing_df.filter(~years.include("run_year"))
    )


def write_new_keys(
    target: StoredTable, table: VaultTable, df: DataFrame, years: Years
) -> None:
    """Overwrite the partitions for ``years`` with effective-dated rows that later runs never update."""
    if table.rule is LoadStrategy.HUB:
        output_df = to_stored_schema(table, df, "run_year")
    else:
        exp_dt = (
            year_end("run_year")
            if table.rule is LoadStrategy.FIXED_TERM
            else open_end()
        )
        output_df = to_stored_schema(
            table, df.withColumn("exp_dt", exp_dt), "exp_dt", "run_year"
        )
    target.replace_partitions(output_df, "run_year", years)


def _append_first_seen(
    target: StoredTable, table: VaultTable, table_input: TableInput, years: Years
) -> None:
    """Insert keys that are not yet in the target, keeping each key's earliest row by year and load time."""
    observations_df = extract_observations(table, table_input.rows, years)
    if table.keys_recur:
        existing_df = read_keys_from_other_years(target, table, years)
        if existing_df is not None and table.follows_records:
            existing_df = prefilter_by_key_hash(
                existing_df, observations_df, table.identity
            )
        # Existing keys get a null run_year, so they sort ahead of all incoming rows with the same key.
        candidates_df = union_all(
            [
                deduplicate_per_year(table, observations_df),
                None if existing_df is None else existing_df.select(*table.identity),
            ]
        )
        keep_earliest = partial(
            first_per_key, keys=table.identity, order=["run_year", *table.lineage]
        )
        observations_df = apply_preserving_clustering(
            table, table_input, candidates_df, keep_earliest
        ).filter("run_year IS NOT NULL")
    write_new_keys(target, table, with_effective_date(table, observations_df), years)


def _merge_versions(
    target: StoredTable, table: VaultTable, table_input: TableInput, years: Years
) -> None:
    """Apply an SCD2 merge: close the open versions that change during ``years`` and insert the new ones."""
    versions_df = build_table_versions(
        table, table_input, years, _read_open_versions(target, table, years)
    )
    histories.write_versions(
        target, _prepare_versions_for_write(table, versions_df), years
    )


def _amend_versions(
    target: StoredTable, table: VaultTable, table_input: TableInput, years: Years
) -> None:
    """Like ``_merge_versions``, for history tables whose end dates are stored separately.

    In these tables a version ends only when the next one starts, so the stored end dates need not be joined.
    """
    prior_versions_df = None
    if target.exists:
        existing_df = target.read_unamended().filter(f"run_year < {years.first}")
        candidates_df = prefilter_by_key_hash(
            existing_df,
            extract_observations(table, table_input.rows, years),
            table.identity,
        )
        prior_versions_df = candidates_df.select(*content_columns(table))
    versions_df = build_table_versions(table, table_input, years, prior_versions_df)
    changed_df = versions_df.filter(
        years.include("year(eff_dt)")
        | closing_year("exp_dt").between(years.first, years.last)
    )
    output_df = _prepare_versions_for_write(table, changed_df).withColumn(
        "ends", F.array("exp_dt")
    )
    histories.write_version_changes(
        target, output_df, years, [*table.identity, "eff_dt"]
    )


def _prepare_versions_for_write(table: VaultTable, versions_df: DataFrame) -> DataFrame:
    # A version that starts in a year's last second and is superseded as the next year begins has zero duration.
    # It is still the valid version at year end, so it is stored for that year's fact rows; read_vault filters it out.
    return to_stored_schema(
        table,
        versions_df.filter(
            "eff_dt < exp_dt OR year(eff_dt) < year(exp_dt + INTERVAL 1 SECOND)"
        ),
        "exp_dt",
    )


def _mirror_master(
    target: StoredTable, table: VaultTable, master_df: DataFrame, years: Years
) -> None:
    """Update stored end dates from the master history and append the versions that start in ``years``."""
    # The history may already include later years; versions closed in those years must stay open in this run.
    as_of_exp_dt = F.expr(f"if(year(exp_dt) < {years.last}, exp_dt, {OPEN_END})")
    versions_df = with_derived_columns(
        master_df.filter("del_ind = 0"), table.feed
    ).withColumn("exp_dt", as_of_exp_dt)
    output_df = versions_df.filter(years.include("year(eff_dt)")).select(
        *content_columns(table), "exp_dt"
    )
    open_versions_df = _read_open_versions(target, table, years)
    if open_versions_df is not None:
        join_keys = [*table.identity, "eff_dt"]
        output_df = output_df.unionByName(
            open_versions_df.join(versions_df.select(*join_keys, "exp_dt"), join_keys)
        )
    histories.write_versions(
        target, to_stored_schema(table, output_df, "exp_dt"), years
    )


def _read_open_versions(
    target: StoredTable, table: VaultTable, years: Years
) -> DataFrame | None:
    versions_df = histories.read_versions_open_before(target, years)
    return None if versions_df is None else versions_df.select(*content_columns(table))
