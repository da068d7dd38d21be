"""Load the five ODS tables and read them back as inputs to the vault."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.functions.calendar import Years
from annalake.ods.batches import (
    delivered_before,
    flag_batch_duplicates,
    drop_null_payment_keys,
    assign_batch_year,
    live_rows,
)
from annalake.ods.master import (
    VALIDITY_COLUMNS_FROM_STORED,
    VALIDITY_COLUMNS_TO_STORED,
    build_master_versions,
)
from annalake.operators.combine import null_safe_join, union_all, null_safe_semi_join
from annalake.sources import histories
from annalake.sources.changes import collect_run_years
from annalake.sources.feeds import ISSUE, MASTER, EventFeed, Feed
from annalake.sources.tables import StoredTable, Warehouse


def ods_name(feed: Feed) -> str:
    """Return the name of a feed's ODS table."""
    return f"ods_{feed.name}"


def load_feed(
    warehouse: Warehouse,
    years: Years,
    feed: Feed,
    source: str,
    cutoff: datetime | None = None,
) -> None:
    """Load a feed's rows for ``years`` from the source folder, excluding events delivered at or after ``cutoff``."""
    table = warehouse.table(ods_name(feed))
    df = feed.read(warehouse.spark, source, years)
    if cutoff is not None and feed is not MASTER:
        df = df.filter(delivered_before(cutoff))
    if feed is MASTER:
        merge_extracts(table, df, years)
    elif feed is ISSUE:
        load_tickets(table, df, years)
    else:
        load_events(table, df, feed, years)


def load_events(
    table: StoredTable, df: DataFrame, feed: EventFeed, years: Years
) -> None:
    """Flag duplicates and overwrite only the partitions for ``years``, even if a year's batch is empty."""
    table.replace_partitions(
        flag_batch_duplicates(assign_batch_year(df, feed, years), feed),
        "run_year",
        years,
    )


def load_tickets(table: StoredTable, df: DataFrame, years: Years) -> None:
    """Load tickets like ``load_events``, but clear a ticket's duplicate flags in earlier years when it reappears.

    Earlier partitions are rewritten only if one of their flags changes.
    """
    batches = assign_batch_year(df, ISSUE, years)
    tickets = flag_batch_duplicates(batches, ISSUE)
    occurrences = batches
    reset_years = []
    stored = table.read_if_exists()
    if stored is not None:
        stale_duplicates = null_safe_semi_join(
            stored.filter(f"run_year < {years.first} AND del_ind = 1"),
            batches,
            ISSUE.key,
        )
        reset_years = collect_run_years(stale_duplicates)
        tickets = union_all(
            [tickets, stored.filter(F.col("run_year").isin(reset_years))]
        )
        occurrences = union_all([batches, stored.filter(f"run_year > {years.last}")])

    last_seen = occurrences.groupBy(*ISSUE.key).agg(
        F.expr("max(run_year) AS last_year")
    )
    updated_tickets = null_safe_join(tickets, last_seen, ISSUE.key, "left").withColumn(
        "del_ind", F.expr("if(run_year < last_year, 0, del_ind)")
    )
    table.replace_partitions(
        updated_tickets.drop("last_year"), "run_year", [*reset_years, *years]
    )


def merge_extracts(table: StoredTable, master_data: DataFrame, years: Years) -> None:
    """Merge the extracts for ``years`` into the stored master data history in a single commit."""
    stored = histories.read_versions_open_before(table, years, "eff_dttm", "exp_dttm")
    open_versions = (
        None
        if stored is None
        else stored.withColumnsRenamed(VALIDITY_COLUMNS_FROM_STORED)
    )
    merged = build_master_versions(master_data, years, open_versions)
    histories.write_versions(
        table, merged.withColumnsRenamed(VALIDITY_COLUMNS_TO_STORED), years, "exp_dttm"
    )


def read_ods(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's ODS table without its partition column."""
    return warehouse.read(ods_name(feed)).drop("run_year", "end_year")


def stored_rows(warehouse: Warehouse, feed: Feed, years: Years) -> DataFrame:
    """Read the ODS rows for ``years``: events, including flagged duplicates, or master data versions."""
    stored = warehouse.read(ods_name(feed))
    if feed is MASTER:
        versions_in_range = stored.filter(
            f"end_year >= {years.first} AND year(eff_dttm) <= {years.last}"
        )
        return versions_in_range.withColumnsRenamed(VALIDITY_COLUMNS_FROM_STORED).drop(
            "end_year"
        )
    return drop_null_payment_keys(stored.filter(years.include("run_year")), feed)


def stored_live_rows(warehouse: Warehouse, feed: Feed, years: Years) -> DataFrame:
    """Read ODS rows like ``stored_rows``, but deduplicate events within each batch."""
    df = stored_rows(warehouse, feed, years)
    if feed is MASTER:
        return df
    unflagged = df.filter("del_ind = 0")
    # Loading later years may have cleared a ticket's duplicate flags, so deduplicate tickets again.
    return live_rows(unflagged, ISSUE) if feed is ISSUE else unflagged
