"""Split feeds into yearly batches and deduplicate them. A record's live row is its top-ranked row."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import Years, year_start
from annalake.operators.duplicates import first_per_key, flag_duplicates
from annalake.sources.feeds import ISSUE, MASTER, PAYMENT, TRAFFIC, EventFeed

# Sort columns that determine a ticket's latest delivery; nulls rank lowest.
DELIVERY_ORDER = (
    "load_dttm",
    "end_time",
    "user_id",
    "start_time",
    "title",
    "description",
    "service",
    "src_name",
)

# Optional column identifying the feed variant. Each variant is deduplicated and aggregated separately.
VARIANT = "variant"


def get_variant_keys(df: DataFrame) -> list[str]:
    """Return the variant column, if present, as an additional grouping and join key."""
    return [VARIANT] if VARIANT in df.columns else []


def assign_batch_year(df: DataFrame, feed: EventFeed, years: Years) -> DataFrame:
    """Filter to rows in the batches for ``years`` and add the batch year as ``run_year``."""
    return df.filter(years.batches_hold(feed.time)).withColumn(
        "run_year", F.expr(f"year({feed.time})")
    )


def read_batches(
    spark: SparkSession, source: str, feed: EventFeed, years: Years
) -> DataFrame:
    """Read an event feed's yearly batches from the source folder."""
    return assign_batch_year(feed.read(spark, source, years), feed, years)


def delivered_before(cutoff: datetime) -> Column:
    """Return a predicate for rows delivered before ``cutoff``, which is timezone-naive like all timestamps here."""
    return F.expr(f"load_dttm < TIMESTAMP_NTZ '{cutoff.isoformat(' ')}'")


def drop_null_payment_keys(df: DataFrame, feed: EventFeed) -> DataFrame:
    """Drop payments with a null document number, since tables downstream of the ODS cannot reference them."""
    return df.filter("pay_doc_num IS NOT NULL") if feed is PAYMENT else df


def get_dedup_order(
    feed: EventFeed, required_columns: Collection[str] | None = None
) -> list[Column]:
    """Return the sort order for deduplication: descending, nulls first.

    Trailing tie-breakers that cannot affect ``required_columns`` are dropped, which prunes their columns
    from the scan and the shuffle.
    """
    sort_keys = feed.ranking
    while (
        required_columns is not None
        and len(sort_keys) > 1
        and sort_keys[-1] not in required_columns
    ):
        sort_keys.pop()
    return [F.expr(sort_key).desc_nulls_first() for sort_key in sort_keys]


def flag_batch_duplicates(batches: DataFrame, feed: EventFeed) -> DataFrame:
    """Return all batch rows with ``tech_dt`` (the batch start) and ``del_ind`` (0 if live, 1 if duplicate)."""
    # The output is sorted by these columns, in this order.
    dedup_keys = list(dict.fromkeys(["run_year", *feed.cluster, *feed.key]))
    flagged = flag_duplicates(batches, dedup_keys, get_dedup_order(feed), feed.cluster)
    return flagged.select(
        *feed.columns, year_start("run_year").alias("tech_dt"), "del_ind", "run_year"
    )


def live_rows(batches: DataFrame, feed: EventFeed, *columns: str) -> DataFrame:
    """Deduplicate within each batch, returning the record key, ``run_year`` and ``columns`` (all by default)."""
    return _deduplicate(batches, feed, [*feed.key, "run_year"], columns)


def deduplicate_across_batches(
    batches: DataFrame, feed: EventFeed, *columns: str
) -> DataFrame:
    """Deduplicate like ``live_rows``, but keep one row per record key across all batches."""
    return _deduplicate(batches, feed, list(feed.key), columns)


def aggregate_record_volumes(traffic: DataFrame) -> DataFrame:
    """Return the deduplicated ``total_bytes`` of each usage record in each batch.

    Usage rows are ranked by the volume itself, so a hash aggregate finds it without sorting:
    the result is the maximum reading, or null if any reading is incomplete.
    """
    readings = traffic.withColumn("total_bytes", F.expr(TRAFFIC.rank_by))
    return readings.groupBy(*TRAFFIC.key, "run_year", *get_variant_keys(traffic)).agg(
        deduplicated_volume_expr()
    )


def deduplicated_volume_expr() -> Column:
    """Return an aggregate for a usage record's maximum ``total_bytes``, which is null if any reading is null."""
    return F.expr(
        "if(bool_or(total_bytes IS NULL), NULL, max(total_bytes)) AS total_bytes"
    )


def get_latest_tickets(issues: DataFrame) -> DataFrame:
    """Return the latest delivery of each ticket across all years, with ``hashsum`` renamed to ``issue_nkey``."""
    latest_first = [F.desc_nulls_last(column) for column in DELIVERY_ORDER]
    return first_per_key(issues, ISSUE.key, latest_first).withColumnRenamed(
        "hashsum", "issue_nkey"
    )


def select_yearly_extracts(
    master_data: DataFrame, years: Years, *columns: str
) -> DataFrame:
    """Return one extract row per subscriber and ``run_year``, with ``columns`` (all by default).

    Rows with the same subscriber and year are exact duplicates, so columns can be pruned before deduplication.
    """
    selected_columns = columns or [
        column
        for column in MASTER.columns
        if column not in ("user_id", "snapshot_year")
    ]
    extracts = master_data.filter(years.include("snapshot_year"))
    return extracts.selectExpr(
        "user_id", *selected_columns, "snapshot_year AS run_year"
    ).distinct()


def listed_users(spark: SparkSession, source: str, years: Years) -> DataFrame:
    """Return the distinct (``user_id``, ``run_year``) pairs in the yearly master data extracts."""
    extracts = MASTER.read(spark, source).filter(years.include("snapshot_year"))
    return extracts.selectExpr("user_id", "snapshot_year AS run_year").distinct()


def _deduplicate(
    batches: DataFrame, feed: EventFeed, keys: list[str], columns: Collection[str]
) -> DataFrame:
    variant_keys = get_variant_keys(batches)
    deduplicated = first_per_key(
        drop_null_payment_keys(batches, feed),
        [*keys, *variant_keys],
        get_dedup_order(feed, columns or None),
    )
    return (
        deduplicated.select(
            *dict.fromkeys([*feed.key, *columns, "run_year", *variant_keys])
        )
        if columns
        else deduplicated
    )
