"""Warehouse row counts, aggregated by the job that loads each group of tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.functions.calendar import OPEN_END
from annalake.mart.loads import CODE_DIMENSIONS, FACT, REGISTRATION_DIMENSION
from annalake.ods.loads import ods_name
from annalake.operators.combine import union_all
from annalake.plans.runs import get_loaded_years
from annalake.session import run_concurrently
from annalake.sources.feeds import FEEDS
from annalake.sources.tables import Warehouse
from annalake.vault import model
from annalake.vault.loads import read_vault

# Maps each table name to the job it is reported under.
Jobs = Mapping[str, str]

_TABLE_GROUPS = {
    "hub_master_codes": model.MASTER_CODE_HUBS,
    "hub_event_codes": model.EVENT_CODE_HUBS,
    "link_payment": model.PAYMENT_LINKS,
    "link_billing": model.BILLING_LINKS,
    "link_issue": model.ISSUE_LINKS,
    "link_fixed_term": model.FIXED_TERM_LINKS,
}
_VAULT_TABLES = {
    table.name: table for table in (*model.VAULT, *model.VAULT_CLOSING_PERIODS)
}


def group_vault_tables_by_job(tables: Iterable[model.VaultTable]) -> Jobs:
    """Map vault tables to jobs. Tables with the same structure share a job; every other table gets its own."""
    job_by_table = {
        table: job for job, group in _TABLE_GROUPS.items() for table in group.values()
    }
    return {table.name: job_by_table.get(table, table.name) for table in tables}


WAREHOUSE_JOBS: Jobs = {
    **{name: name for name in (*map(ods_name, FEEDS), FACT, REGISTRATION_DIMENSION)},
    **group_vault_tables_by_job(model.VAULT),
    **dict.fromkeys(CODE_DIMENSIONS, "dm_code_dimensions"),
}


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the consumer-facing view of any warehouse table."""
    return (
        read_vault(warehouse, _VAULT_TABLES[name])
        if name in _VAULT_TABLES
        else warehouse.read(name)
    )


def register_views(warehouse: Warehouse) -> Sequence[str]:
    """Register each table as a temp view of the same name for ``spark.sql``, and return the names."""
    table_names = warehouse.table_names()
    for name in table_names:
        read_table(warehouse, name).createOrReplaceTempView(name)
    return table_names


def get_loaded_years_by_table(warehouse: Warehouse) -> dict[str, list[int]]:
    """Return the loaded years for each table written by the yearly load."""
    table_names = sorted({*WAREHOUSE_JOBS, *_VAULT_TABLES})
    return {
        name: sorted(years)
        for name in table_names
        if (years := get_loaded_years(warehouse.table(name)))
    }


def count_rows_by_job(warehouse: Warehouse, jobs: Jobs = WAREHOUSE_JOBS) -> DataFrame:
    """Return the current ``row_count`` and ``open_rows`` per job, including jobs whose tables are empty."""
    return _count_rows(warehouse, jobs, {})


def count_rows_by_job_and_year(warehouse: Warehouse, jobs: Jobs) -> DataFrame:
    """Return ``row_count`` and ``open_rows`` of vault tables per job and ``run_year`` (the year of ``eff_dt``)."""
    return _count_rows(warehouse, jobs, {"run_year": F.year("eff_dt")})


def _count_rows(
    warehouse: Warehouse, jobs: Jobs, group_cols: Mapping[str, Column]
) -> DataFrame:
    def count_table_rows(name: str, job: str) -> DataFrame:
        df = read_table(warehouse, name)
        end_col = next(
            (column for column in ("exp_dt", "exp_dttm") if column in df.columns), None
        )
        open_count_expr = f"count_if({end_col} = {OPEN_END})" if end_col else "0L"
        grouped = df.groupBy(
            *(column.alias(alias) for alias, column in group_cols.items())
        )
        return grouped.agg(
            F.expr(f"'{job}' AS job"),
            F.expr("count(*) AS stored"),
            F.expr(f"{open_count_expr} AS open"),
        )

    counts_df = union_all(
        run_concurrently(
            warehouse.spark, [partial(count_table_rows, *item) for item in jobs.items()]
        )
    )
    return counts_df.groupBy("job", *group_cols).agg(
        F.expr("sum(stored) AS row_count"), F.expr("sum(open) AS open_rows")
    )
