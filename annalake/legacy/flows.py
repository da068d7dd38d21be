"""Flows that load tables using the legacy rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from annalake.functions.calendar import Years
from annalake.legacy import loads
from annalake.legacy.activity import multiplied_activity
from annalake.ods.batches import drop_null_payment_keys, read_batches
from annalake.ods.loads import ods_name, stored_rows
from annalake.ods.master import build_master_versions
from annalake.plans.flows import (
    build_mart_layer,
    build_ods_layer,
    build_vault_flow,
    build_vault_layers,
)
from annalake.plans.runs import Flow
from annalake.sources.feeds import MASTER
from annalake.sources.tables import Warehouse
from annalake.vault.inputs import TableInput
from annalake.vault.model import (
    LINK_PAYMENT_USER,
    VAULT,
    VAULT_CLOSING_PERIODS,
    VaultTable,
)


def legacy_flow(source: str) -> Flow:
    """Build the flow for all 47 tables. Malformed billing periods are quarantined instead of failing the run."""
    layers = {
        "ods": {**build_ods_layer(source), **legacy_master_flow(source).layers["ods"]},
        **build_vault_layers(VAULT, _read_stored_input, loads.load_table),
        "mart": build_mart_layer(multiplied_activity),
    }
    return Flow("legacy_full", layers, legacy=True)


def legacy_vault_flow() -> Flow:
    """Build a flow that loads only the vault from the stored ODS, closing billing periods absent from a year."""
    layers = build_vault_layers(
        VAULT_CLOSING_PERIODS, _read_stored_input, loads.load_table
    )
    return Flow("legacy_vault", layers, needs=build_vault_flow().needs, legacy=True)


def legacy_master_flow(source: str) -> Flow:
    """Build a flow that loads only the master history."""
    return Flow(
        "legacy_master",
        {"ods": {ods_name(MASTER): partial(loads.load_master, source=source)}},
        legacy=True,
    )


def legacy_table_flow(source: str, table: VaultTable) -> Flow:
    """Build a flow that loads a single vault table directly from its source feed."""

    def read_input(
        warehouse: Warehouse, target_table: VaultTable, years: Years
    ) -> TableInput:
        return TableInput(
            read_standalone_input(warehouse.spark, source, target_table, years)
        )

    return Flow(
        f"legacy_{table.name}",
        build_vault_layers([table], read_input, loads.load_table),
        legacy=True,
    )


def read_standalone_input(
    spark: SparkSession, source: str, table: VaultTable, years: Years
) -> DataFrame:
    """Read the input for a standalone legacy load: batch rows including duplicates, or master history versions.

    In a standalone load, the payment-to-subscriber link includes only payments with a non-null ``user_id``.
    """
    feed = table.feed
    if feed is MASTER:
        return build_master_versions(feed.read(spark, source), years)
    batches_df = drop_null_payment_keys(read_batches(spark, source, feed, years), feed)
    return (
        batches_df.filter("user_id IS NOT NULL")
        if table is LINK_PAYMENT_USER
        else batches_df
    )


def _read_stored_input(
    warehouse: Warehouse, table: VaultTable, years: Years
) -> TableInput:
    return TableInput(stored_rows(warehouse, table.feed, years))
