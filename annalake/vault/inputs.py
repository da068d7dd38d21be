"""Inputs for vault tables, read from the operational data store (ODS) or directly from a feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from annalake.functions.calendar import Years
from annalake.ods.batches import drop_null_payment_keys, assign_batch_year, live_rows
from annalake.ods.loads import stored_live_rows, stored_rows
from annalake.ods.master import build_master_versions
from annalake.operators.skew import (
    LARGE_MARK,
    KeySkewProfile,
    Transform,
    detect_skewed_keys,
)
from annalake.sources.feeds import MASTER
from annalake.sources.tables import Warehouse
from annalake.vault.model import LoadStrategy, VaultTable


@dataclass(frozen=True)
class TableInput:
    """A run's batch rows or master versions, with the table's key skew profile if already computed."""

    rows: DataFrame
    keys: KeySkewProfile | None = None


ReadInput = Callable[[Warehouse, VaultTable, Years], TableInput]


def input_from_store(
    warehouse: Warehouse, table: VaultTable, years: Years
) -> TableInput:
    """Read the table's input from the ODS."""
    read_fn = stored_live_rows if table.needs_winners else stored_rows
    return TableInput(read_fn(warehouse, table.feed, years))


def build_input_from_feed(
    table: VaultTable, raw_rows: DataFrame, years: Years
) -> TableInput:
    """Build the same input as ``input_from_store`` from the raw rows of the table's feed.

    If the table later groups its input by all or part of the record key, the rows are repartitioned by those
    columns up front, so deduplication and the table load share one shuffle. A feed's clusters stay co-located
    as long as none of them is too large for a single task.
    """
    feed = table.feed
    if feed is MASTER or not (
        table.follows_records or table.rule is LoadStrategy.EVENTS
    ):
        return TableInput(build_common_input([table], raw_rows, years))
    batches = drop_null_payment_keys(assign_batch_year(raw_rows, feed, years), feed)
    skew_profile = detect_skewed_keys(
        batches, (feed.cluster or feed.key) if table.follows_records else table.identity
    )
    if table.cluster and skew_profile.is_large is not None:
        skew_profile = detect_skewed_keys(batches, feed.key)
    if not set(skew_profile.columns) <= set(feed.key):
        return TableInput(_select_input_rows([table], batches), skew_profile)
    return TableInput(
        skew_profile.in_one_shuffle(batches, partial(_select_input_rows, [table])),
        skew_profile.by_mark(),
    )


def build_common_input(
    tables: Sequence[VaultTable], raw_rows: DataFrame, years: Years
) -> DataFrame:
    """Build a shared input for several tables that load from the same feed."""
    feed = tables[0].feed
    if feed is MASTER:
        return build_master_versions(raw_rows, years)
    return _select_input_rows(tables, assign_batch_year(raw_rows, feed, years))


def apply_preserving_clustering(
    table: VaultTable, table_input: TableInput, rows: DataFrame, transform: Transform
) -> DataFrame:
    """Apply a transform that groups ``rows`` by the table's key, preserving the clustering of a stored input."""
    if table_input.keys or not table.cluster:
        return transform(rows)
    return (
        detect_skewed_keys(rows, table.cluster)
        .in_one_shuffle(rows, transform)
        .drop(LARGE_MARK)
    )


def _select_input_rows(tables: Sequence[VaultTable], batches: DataFrame) -> DataFrame:
    """Return the live rows with the columns the tables use, or all rows if no table requires deduplication."""
    if not any(table.needs_winners for table in tables):
        return batches
    feed = tables[0].feed
    required_columns = {
        column for table in tables for column in (*table.source_columns, *table.lineage)
    }
    return live_rows(
        batches,
        feed,
        *(column for column in feed.columns if column in required_columns),
    )
