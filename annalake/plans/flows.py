"""Flow definitions: the loads for each type of run and their execution order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from annalake.functions.calendar import Years
from annalake.mart import loads as mart
from annalake.mart.activity import activity_in_vault
from annalake.ods import loads as ods
from annalake.plans.runs import Flow, Layer, next_year, run_flow
from annalake.session import materialize, scratch_scope
from annalake.sources.feeds import FEEDS, MASTER, Feed, read_feeds
from annalake.sources.tables import Warehouse
from annalake.vault import loads as vault
from annalake.vault.inputs import (
    ReadInput,
    TableInput,
    build_common_input,
    build_input_from_feed,
    input_from_store,
)
from annalake.vault.model import VAULT, VAULT_CLOSING_PERIODS, LoadStrategy, VaultTable

LoadTable = Callable[[Warehouse, Years, VaultTable, ReadInput], None]


def build_ods_layer(
    source: str, feeds: Sequence[Feed] = FEEDS, cutoff: datetime | None = None
) -> Layer:
    """Build the layer that ingests feeds from the source directory into the operational data store (ODS)."""
    return {
        ods.ods_name(feed): partial(
            ods.load_feed, feed=feed, source=source, cutoff=cutoff
        )
        for feed in feeds
    }


def build_vault_layers(
    tables: Sequence[VaultTable],
    read_input: ReadInput = input_from_store,
    load_table: LoadTable = vault.load_table,
) -> dict[str, Layer]:
    """Build the hub layer, then the satellite and link layer, which also loads a satellite's rejected periods."""
    loads = {
        table: partial(load_table, table=table, read_input=read_input)
        for table in tables
    }
    hubs = {
        table.name: load
        for table, load in loads.items()
        if table.rule is LoadStrategy.HUB
    }
    non_hubs = {
        table.name: load
        for table, load in loads.items()
        if table.rule is not LoadStrategy.HUB
    }
    for table in tables:
        if table.rejects_periods:
            non_hubs[vault.REJECTED_PERIODS] = partial(
                vault.load_rejected_periods, table=table, read_input=read_input
            )
    return {"hubs": hubs, "satellites_and_links": non_hubs}


def build_mart_layer(read_activity: mart.ReadActivity = activity_in_vault) -> Layer:
    """Build the layer that loads the fact table and its dimensions."""
    return {
        mart.FACT: partial(mart.load_fact, read_activity=read_activity),
        mart.REGISTRATION_DIMENSION: mart.load_registration_dimension,
        **{
            name: partial(mart.load_code_dimension, name=name)
            for name in mart.CODE_DIMENSIONS
        },
    }


def build_full_flow(source: str, cutoff: datetime | None = None) -> Flow:
    """Build the end-to-end flow for all 47 tables. With a ``cutoff``, only events delivered before it are loaded."""
    return Flow(
        "full",
        {
            "ods": build_ods_layer(source, cutoff=cutoff),
            **build_vault_layers(VAULT),
            "mart": build_mart_layer(),
        },
    )


def build_subflow(full_flow: Flow, name: str, tables: Sequence[str]) -> Flow:
    """Build a flow for selected tables from one layer of ``full_flow``. Their upstream tables must be loaded."""
    vault_tables = [table for table in VAULT if table.name in tables]
    targets = [
        *tables,
        *(vault.REJECTED_PERIODS for table in vault_tables if table.rejects_periods),
    ]
    loads = {
        table: load
        for layer in full_flow.layers.values()
        for table, load in layer.items()
        if table in targets
    }
    dependencies = [ods.ods_name(table.feed) for table in vault_tables]
    dependencies += [
        upstream.name
        for table in tables
        for upstream in mart.MART_INPUTS.get(table, ())
    ]
    return replace(
        full_flow,
        name=f"only_{name}",
        layers={name: loads},
        needs=tuple(dependencies),
        grows_only=ods.ods_name(MASTER) not in tables
        and all(table.grows_only for table in vault_tables),
        any_order=set(tables) <= set(mart.MART_TABLES),
    )


def build_ods_flow(source: str, feeds: Sequence[Feed] = FEEDS) -> Flow:
    """Build a flow that loads only the ODS."""
    return Flow("ods", {"ods": build_ods_layer(source, feeds)})


def build_vault_flow() -> Flow:
    """Build a flow that loads only the vault from an existing ODS, closing billing periods missing from a year."""
    return Flow(
        "vault",
        build_vault_layers(VAULT_CLOSING_PERIODS),
        needs=tuple(map(ods.ods_name, FEEDS)),
    )


def build_mart(
    spark: SparkSession,
    source: str,
    years: Years,
    folder: str | None,
    tables: Sequence[str],
) -> Warehouse:
    """Load the selected mart tables from the stored vault, first backfilling only the years it is missing."""
    warehouse = Warehouse(spark, folder)
    dependencies = [table for name in tables for table in mart.MART_INPUTS[name]]
    next_year_by_table = {
        table: next_year(warehouse.table(table.name), years) for table in dependencies
    }
    for start_year in sorted(
        year for year in set(next_year_by_table.values()) if year <= years.last
    ):
        backfill_tables = [
            table for table, year in next_year_by_table.items() if year == start_year
        ]
        build_vault_tables(
            spark,
            source,
            Years(start_year, years.last),
            warehouse.root.url,
            backfill_tables,
        )
    run_flow(
        warehouse, build_subflow(build_full_flow(source), tables[0], tables), years
    )
    return warehouse


def build_vault_tables(
    spark: SparkSession,
    source: str,
    years: Years,
    folder: str | None,
    tables: Sequence[VaultTable],
) -> Warehouse:
    """Load the selected vault tables directly from the feeds.

    Produces the same tables as the full flow without persisting the ODS.
    """
    feeds = list(dict.fromkeys(table.feed for table in tables))
    raw_feeds = dict(zip(feeds, read_feeds(spark, source, *feeds, years=years)))
    warehouse = Warehouse(spark, folder)
    with scratch_scope(spark):
        shared_inputs = _build_shared_inputs(tables, raw_feeds, years)

        def read_input(_: Warehouse, table: VaultTable, run_years: Years) -> TableInput:
            return shared_inputs.get(table) or build_input_from_feed(
                table, raw_feeds[table.feed], run_years
            )

        grows_only = all(table.grows_only for table in tables)
        run_flow(
            warehouse,
            Flow(
                "tables", build_vault_layers(tables, read_input), grows_only=grows_only
            ),
            years,
        )
    return warehouse


def _build_shared_inputs(
    tables: Sequence[VaultTable], raw_feeds: Mapping[Feed, DataFrame], years: Years
) -> dict[VaultTable, TableInput]:
    """Materialize one shared input for tables that read the same feed, to avoid deduplicating it repeatedly."""
    shared_inputs = {}
    for feed, rows in raw_feeds.items():
        consumers = [
            table for table in tables if table.feed is feed and table.needs_winners
        ]
        consumers = [
            table for table in consumers if table.rule is not LoadStrategy.KEY_PART
        ]
        if len(consumers) > 1:
            shared_inputs |= dict.fromkeys(
                consumers,
                TableInput(materialize(build_common_input(consumers, rows, years))),
            )
    return shared_inputs
