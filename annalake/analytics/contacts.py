"""As-of joins that look up a subscriber's payment account and phone number at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years, month_start
from annalake.ods.batches import (
    get_latest_tickets,
    read_batches,
    deduplicated_volume_expr,
)
from annalake.operators.combine import union_all
from annalake.operators.skew import KeySkewProfile, detect_skewed_keys
from annalake.operators.temporal import join_as_of
from annalake.plans import reuse
from annalake.session import materialize
from annalake.sources.feeds import ISSUE, TRAFFIC
from annalake.vault.model import SAT_USER_PROP


def asof_issue_contact(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Enrich each ticket with its subscriber's account and phone number, if any, as of the time it was opened."""
    raw_tickets = ISSUE.read(spark, source)
    tickets = get_latest_tickets(raw_tickets).select(
        "issue_nkey", "user_id", "start_time"
    )
    contacts, user_skew = _build_contact_history(
        spark, source, years, folder, raw_tickets
    )
    enriched_tickets = join_as_of(tickets, contacts, user_skew, "start_time")
    return enriched_tickets.selectExpr(
        *tickets.columns, "user_account", "user_phone", "eff_dt AS contact_since"
    )


def asof_traffic_account(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Aggregate usage record counts and bytes by month and payment account; unmatched records get a null account."""
    traffic = read_batches(spark, source, TRAFFIC, years)
    readings = traffic.selectExpr(*TRAFFIC.key, f"{TRAFFIC.rank_by} AS total_bytes")
    contacts, user_skew = _build_contact_history(spark, source, years, folder, traffic)
    user_skew = user_skew.with_tasks_for(union_all([readings, contacts]))
    return (
        user_skew.apart(
            _attribute_traffic_to_accounts, readings, contacts.drop("user_phone")
        )
        .groupBy("user_account", month_start("timestamp_src").alias("month_start"))
        .agg(
            F.expr("count(*) AS record_cnt"),
            F.expr("coalesce(sum(total_bytes), 0) AS total_bytes"),
        )
    )


def _attribute_traffic_to_accounts(
    users: KeySkewProfile, readings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """As-of join usage readings to accounts, then deduplicate them by record key.

    All readings of a record match the same account, so deduplication can run after the join's shuffle.
    """
    attributed_readings = join_as_of(readings, accounts, users, "timestamp_src")
    return attributed_readings.groupBy(*TRAFFIC.key, "user_account").agg(
        deduplicated_volume_expr()
    )


def _build_contact_history(
    spark: SparkSession,
    source: str,
    years: Years,
    folder: str | None,
    lookup_df: DataFrame,
) -> tuple[DataFrame, KeySkewProfile]:
    """Return the contact history and the ``user_id`` skew profile of its union with ``lookup_df``."""
    (contacts,) = map(
        materialize,
        reuse.get_or_build_histories(spark, source, years, folder, SAT_USER_PROP),
    )
    return contacts, detect_skewed_keys(union_all([lookup_df, contacts]), ["user_id"])
