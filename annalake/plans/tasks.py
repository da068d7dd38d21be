"""Entry points that load a subset of warehouse tables from their upstream tables, leaving the rest unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.legacy.flows import legacy_flow
from annalake.mart.loads import FACT, MART_INPUTS, MART_TABLES, control_totals
from annalake.ods.loads import ods_name
from annalake.plans.flows import (
    build_full_flow,
    build_ods_flow,
    build_subflow,
    build_vault_layers,
)
from annalake.plans.runs import Flow, load_missing, get_loaded_years, run_flow
from annalake.plans.summaries import WAREHOUSE_JOBS, count_rows_by_job
from annalake.sources.feeds import FEEDS
from annalake.sources.tables import Warehouse
from annalake.vault.model import VAULT

# Tables that ``warehouse_task_rerun`` loads one year ahead of the others.
REHEARSED_LOADS = (
    "link_device_user",
    "link_user_profile",
    "sat_billing_prop",
    "sat_issue_prop",
    "sat_device",
    "hub_payment",
)


def load_table(
    spark: SparkSession, folder: str, table: str, year: int, source: str | None = None
) -> Warehouse:
    """Load or reload one year of any of the 47 tables.

    Only ODS tables require ``source``; the vault is loaded from the persisted ODS, and the mart from the persisted
    vault. Raises ``LoadOrderError`` if the upstream tables lack the year, or if the ODS or the vault would skip a
    year. If a history table already contains later years, they are reloaded too because they depend on this one.
    """
    if table not in WAREHOUSE_JOBS:
        raise ValueError(f"{table!r} is not a table of the warehouse")
    if source is None and table in map(ods_name, FEEDS):
        raise ValueError(
            f"{table} is loaded from its feed, and so needs a source folder"
        )
    warehouse = Warehouse(spark, folder)
    flow = _build_compatible_subflow(warehouse, source, table, [table])
    last_year = (
        year
        if flow.grows_only
        else max(get_loaded_years(warehouse.table(table)) | {year})
    )
    run_flow(warehouse, flow, Years(year, last_year))
    return warehouse


def load_mart(
    spark: SparkSession, folder: str, first_year: int, last_year: int
) -> Warehouse:
    """Rebuild the given fact table years and all four dimensions from the vault, which must contain those years."""
    warehouse = Warehouse(spark, folder)
    run_flow(
        warehouse,
        _build_compatible_subflow(warehouse, None, "mart", MART_TABLES),
        Years(first_year, last_year),
    )
    return warehouse


def mart_only_load(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Load the vault if needed, build the mart from the vault alone, and return the mart's control totals."""
    warehouse = Warehouse(spark, folder)
    input_tables = {table.name for tables in MART_INPUTS.values() for table in tables}
    if not all(
        get_loaded_years(warehouse.table(name)).issuperset(years)
        for name in input_tables
    ):
        load_missing(warehouse, build_ods_flow(source), years)
        load_missing(
            warehouse, Flow("vault_for_mart", build_vault_layers(VAULT)), years
        )
    return control_totals(load_mart(spark, warehouse.root.url, years.first, years.last))


def warehouse_task_rerun(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Rerun individual table loads and return each job's last loaded year, row count and open row count.

    Loads all years into the ODS and all but the last into the other tables. Then runs six vault loads twice
    each for the last year and rebuilds the fact table for the middle year, without rereading the feeds.
    """
    warehouse = Warehouse(spark, folder)
    load_missing(warehouse, build_full_flow(source), Years(years.first, years.last - 1))
    load_missing(warehouse, build_ods_flow(source), years)
    for table in REHEARSED_LOADS * 2:
        load_table(spark, warehouse.root.url, table, years.last)
    load_table(spark, warehouse.root.url, FACT, (years.first + years.last) // 2)

    last_years_df = spark.createDataFrame(
        [
            (job, max(get_loaded_years(warehouse.table(table))))
            for table, job in WAREHOUSE_JOBS.items()
        ],
        "job string, year int",
    )
    return (
        last_years_df.groupBy("job")
        .agg(F.expr("max(year) AS last_year"))
        .join(count_rows_by_job(warehouse), "job")
    )


def _build_compatible_subflow(
    warehouse: Warehouse, source: str | None, name: str, tables: Sequence[str]
) -> Flow:
    """Build a subflow of the regular flow, or of the legacy flow if it loaded any upstream or target table."""
    regular_flow = build_subflow(build_full_flow(source), name, tables)
    latest_runs = (
        warehouse.table(table).last_stamp or {}
        for table in (*regular_flow.needs, *tables)
    )
    return (
        build_subflow(legacy_flow(source), name, tables)
        if any(run.get("legacy") for run in latest_runs)
        else regular_flow
    )
