"""Current state of support tickets, maintained from the stream of ticket updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.ordering import max_struct
from annalake.ods.batches import DELIVERY_ORDER
from annalake.operators.combine import union_all, null_safe_semi_join
from annalake.session import materialize
from annalake.sources.changes import upsert
from annalake.sources.feeds import ISSUE
from annalake.sources.tables import Warehouse
from annalake.streaming.micro_batches import (
    UNTIL_CAUGHT_UP,
    Pace,
    consume_stream,
    append_new_rows,
)

TICKET_STATE = "ticket_state"


def stream_ticket_state(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain the latest record for each ticket, whether it is open, and how many times it has been closed."""
    deliveries = ISSUE.read_stream(
        spark, source, pace.files_per_batch
    ).withColumnRenamed("hashsum", "issue_nkey")
    warehouse = Warehouse(spark, folder)
    consume_stream(deliveries, warehouse, TICKET_STATE, merge_deliveries, pace)
    return warehouse.read(TICKET_STATE).selectExpr(
        "issue_nkey",
        "user_id",
        "service",
        "start_time",
        "end_time",
        "end_time IS NULL AS is_open",
        "closings",
    )


def merge_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert a micro-batch into the ticket state table, partitioned by the year of each ticket's latest load.

    Distinct closing times are stored in a separate table so that a ticket's row cannot grow without bound.
    """
    closings = deliveries.filter("end_time IS NOT NULL").selectExpr(
        "issue_nkey", "end_time", "year(end_time) AS run_year"
    )
    new_closings = append_new_rows(
        warehouse.table("ticket_closings"), closings
    ).new.selectExpr("issue_nkey", "1L AS closings")
    table = warehouse.table(TICKET_STATE)
    existing = (
        materialize(null_safe_semi_join(table.read(), deliveries, ["issue_nkey"]))
        if table.exists
        else None
    )
    tickets = (
        union_all([deliveries, new_closings, existing])
        .groupBy("issue_nkey")
        .agg(
            max_struct(DELIVERY_ORDER, nulls_greatest=False).alias("latest"),
            F.expr("coalesce(sum(closings), 0) AS closings"),
        )
        .selectExpr(
            "issue_nkey", "latest.*", "closings", "year(latest.load_dttm) AS run_year"
        )
    )
    upsert(table, ["issue_nkey"], tickets, stale=existing)
