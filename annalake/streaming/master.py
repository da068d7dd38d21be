"""Subscriber master history, maintained from extracts that may arrive in parts and out of order."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.ods.loads import merge_extracts
from annalake.sources.changes import collect_run_years
from annalake.sources.feeds import MASTER
from annalake.sources.tables import Warehouse
from annalake.streaming.micro_batches import (
    UNTIL_CAUGHT_UP,
    Pace,
    consume_stream,
    append_new_rows,
)

MASTER_HISTORY = "live_master_history"
EXTRACTS = "master_extracts"


def stream_master_merge(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Merge extracts into the master history as they arrive.

    While the stream runs, the history extends to the latest year received. Once it has caught up, all of
    ``years`` are considered complete, so a year with no rows is treated as an empty snapshot.
    """
    rows = MASTER.read_stream(spark, source, pace.files_per_batch).filter(
        years.include("snapshot_year")
    )
    warehouse = Warehouse(spark, folder)
    consume_stream(
        rows,
        warehouse,
        MASTER_HISTORY,
        partial(merge_pieces, first_year=years.first),
        pace,
    )
    last_merged_year = _get_last_merged_year(warehouse, years.first)
    if last_merged_year < years.last:
        _merge(
            warehouse,
            MASTER.read(spark, source).limit(0),
            Years(last_merged_year + 1, years.last),
        )
    return warehouse.read(MASTER_HISTORY).drop("end_year")


def merge_pieces(warehouse: Warehouse, rows: DataFrame, first_year: int) -> None:
    """Rerun the merge from the earliest year affected by a micro-batch.

    This retracts the tombstones of subscribers who were missing only because earlier extracts were incomplete.
    """
    delivered = append_new_rows(
        warehouse.table(EXTRACTS), rows.withColumnRenamed("snapshot_year", "run_year")
    )
    affected_years = collect_run_years(delivered.new)
    if affected_years:
        last_merged_year = _get_last_merged_year(warehouse, first_year)
        years = Years(
            min(affected_years[0], last_merged_year + 1),
            max(affected_years[-1], last_merged_year),
        )
        _merge(
            warehouse,
            delivered.so_far.withColumnRenamed("run_year", "snapshot_year"),
            years,
        )


def _merge(warehouse: Warehouse, extracts: DataFrame, years: Years) -> None:
    """Merge extracts. This is idempotent, so the commit is stamped with the years instead of the batch ID."""
    merge_extracts(
        warehouse.stamped(asdict(years)).table(MASTER_HISTORY), extracts, years
    )


def _get_last_merged_year(warehouse: Warehouse, first_year: int) -> int:
    stamp = warehouse.table(MASTER_HISTORY).last_stamp
    return first_year - 1 if stamp is None else stamp["last"]
