"""Read report inputs from the warehouse in ``folder`` when available, otherwise build them from the feeds.

A stored history or fact table is much smaller than its source feeds, so reports on a loaded warehouse are
cheap. Such reports reflect the data as of the load and exclude rows that have arrived since.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from annalake.functions.calendar import Years
from annalake.mart.activity import FACT_INPUTS, read_feed_activity, activity_in_vault
from annalake.mart.loads import FACT, REGISTRATION_DIMENSION, read_fact
from annalake.mart.measures import FACT_COLUMNS, Activity, build_yearly_fact
from annalake.ods.loads import ods_name, stored_rows
from annalake.ods.master import build_master_versions, get_yearly_profiles
from annalake.plans.flows import build_vault_tables
from annalake.plans.runs import get_loaded_years
from annalake.session import run_concurrently
from annalake.sources.feeds import MASTER
from annalake.sources.tables import Warehouse
from annalake.vault.history import build_history_from_feed
from annalake.vault.loads import read_versions
from annalake.vault.model import VaultTable
from annalake.vault.staging import with_derived_columns


def get_or_build_histories(
    spark: SparkSession,
    source: str,
    years: Years,
    folder: str | None,
    *tables: VaultTable,
) -> list[DataFrame]:
    """Return satellite and link versions by business key, as of the end of ``years``."""

    def get_history(table: VaultTable) -> DataFrame:
        warehouse = _find_reusable_warehouse(spark, folder, years, table.name)
        return (
            read_versions(warehouse, table)
            if warehouse
            else build_history_from_feed(spark, source, years, table)
        )

    return run_concurrently(spark, [partial(get_history, table) for table in tables])


def get_or_build_vault_tables(
    spark: SparkSession,
    source: str,
    years: Years,
    folder: str | None,
    *tables: VaultTable,
) -> Warehouse:
    """Return a warehouse containing ``tables``, reusing the one in ``folder`` or building one in scratch space."""
    warehouse = _find_reusable_warehouse(
        spark, folder, years, *(table.name for table in tables)
    )
    return warehouse or build_vault_tables(spark, source, years, None, tables)


def get_or_build_master_history(
    spark: SparkSession, source: str, years: Years, folder: str | None
) -> DataFrame:
    """Return the versions and tombstones of the subscriber master data as of the end of ``years``."""
    warehouse = _find_reusable_warehouse(spark, folder, years, ods_name(MASTER))
    return (
        stored_rows(warehouse, MASTER, years)
        if warehouse
        else build_master_versions(MASTER.read(spark, source), years)
    )


def get_or_build_activity(
    spark: SparkSession, source: str, years: Years, folder: str | None
) -> Activity:
    """Return the activity data used to build the fact table for ``years``."""
    warehouse = _find_reusable_warehouse(
        spark, folder, years, *(table.name for table in FACT_INPUTS)
    )
    return (
        activity_in_vault(warehouse, years)
        if warehouse
        else read_feed_activity(spark, source, years)
    )


def get_or_build_fact(
    spark: SparkSession, source: str, years: Years, folder: str | None
) -> DataFrame:
    """Return the fact table for ``years``, keyed by dimension values."""
    warehouse = _find_reusable_warehouse(spark, folder, years, FACT)
    if warehouse:
        return read_fact(warehouse)
    return build_yearly_fact(
        get_or_build_activity(spark, source, years, folder)
    ).select(*FACT_COLUMNS)


def get_or_build_registration_months(
    spark: SparkSession, source: str, years: Years, folder: str | None
) -> DataFrame:
    """Return ``reg_year_month`` and ``reg_year`` for the registration months in use at the end of ``years``."""
    warehouse = _find_reusable_warehouse(spark, folder, years, REGISTRATION_DIMENSION)
    if warehouse:
        return warehouse.read(REGISTRATION_DIMENSION).select(
            "reg_year_month", "reg_year"
        )
    profiles = get_yearly_profiles(
        get_or_build_master_history(spark, source, years, folder),
        Years(years.last, years.last),
    )
    return (
        with_derived_columns(profiles, MASTER)
        .select("reg_year_month", "reg_year")
        .dropna()
        .distinct()
    )


def _find_reusable_warehouse(
    spark: SparkSession, folder: str | None, years: Years, *names: str
) -> Warehouse | None:
    """Return the warehouse if all named tables were loaded for exactly ``years`` with non-legacy rules, else None."""
    if folder is None:
        return None
    warehouse = Warehouse(spark, folder)
    tables = map(warehouse.table, names)
    is_reusable = all(
        get_loaded_years(table) == set(years) and not table.last_stamp.get("legacy")
        for table in tables
    )
    return warehouse if is_reusable else None
