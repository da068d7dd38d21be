"""Audits of the raw feeds: row count reconciliation, row validation and orphan key detection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.functions.periods import period_month
from annalake.ods.batches import assign_batch_year
from annalake.operators.combine import union_all, union_with_label
from annalake.session import run_concurrently
from annalake.sources.feeds import (
    BILLING,
    EVENT_FEEDS,
    FEEDS,
    ISSUE,
    MASTER,
    PAYMENT,
    TRAFFIC,
    EventFeed,
    read_feeds,
)
from annalake.sources.tables import Warehouse


def audit_batch_reconciliation(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Reconcile source row counts per feed and year: live, duplicate, or excluded from all batches (by reason)."""
    feed_dfs = zip(EVENT_FEEDS, read_feeds(spark, source, *EVENT_FEEDS))
    return union_with_label(
        "feed",
        {feed.name: _count_load_outcomes(df, feed, years) for feed, df in feed_dfs},
    )


def _count_load_outcomes(df: DataFrame, feed: EventFeed, years: Years) -> DataFrame:
    load_outcome = (
        F.when(F.expr("event_year IS NULL"), "no_time")
        .when(~years.include("event_year"), "out_of_range")
        .when(~years.batches_hold(feed.time), "between_batches")
        .otherwise("loaded")
    )
    return (
        df.withColumn("event_year", F.expr(f"year({feed.time})"))
        .groupBy("event_year", load_outcome.alias("fate"), *feed.key)
        .count()
        .groupBy("event_year", "fate")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count_if(fate = 'loaded') AS live_rows"),
            F.expr("sum(if(fate = 'loaded', count - 1, 0)) AS duplicate_rows"),
        )
    )


def validation_rules(feed: EventFeed) -> dict[str, Column]:
    """Return a feed's validation rules by name, each as a predicate that is true when a row violates it."""
    rules = {
        "no_user": F.isnull("user_id"),
        "no_time": F.isnull("start_time" if feed is ISSUE else feed.time),
    }
    if feed in (PAYMENT, BILLING):
        rules |= {
            "no_amount": F.isnull("amount"),
            "bad_period": period_month().isNull(),
        }
    if feed is PAYMENT:
        rules["no_document"] = F.isnull("pay_doc_num")
    if feed is TRAFFIC:
        rules["no_device"] = F.isnull("device_id")
        rules["bad_bytes"] = F.expr(
            "(bytes_sent >= 0 AND bytes_received >= 0) IS NOT TRUE"
        )
    if feed is ISSUE:
        rules["ends_before_start"] = F.expr("end_time < start_time")
    return rules


def audit_source_validation(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Split each event feed into valid and quarantined rows, and count the violations of each rule.

    Every row is written once to ``validated_<feed>``: to the partition ``quarantined=0`` if it passes, and
    to ``quarantined=1`` with its ``broken_rules`` if not.
    """
    warehouse = Warehouse(spark, folder)
    violation_counts = run_concurrently(
        spark, [partial(_validate, warehouse, source, feed) for feed in EVENT_FEEDS]
    )
    return union_with_label(
        "feed",
        {feed.name: counts for feed, counts in zip(EVENT_FEEDS, violation_counts)},
    )


def _validate(warehouse: Warehouse, source: str, feed: EventFeed) -> DataFrame:
    rules = validation_rules(feed)
    # Use concat_ws and split because they support codegen, whereas filtering an array does not.
    violations = F.nullif(
        F.concat_ws(
            ",", *(F.when(predicate, name) for name, predicate in rules.items())
        ),
        F.lit(""),
    )
    flagged_df = feed.read(warehouse.spark, source).withColumn(
        "broken_rules", F.split(violations, ",")
    )
    table = warehouse.table(f"validated_{feed.name}")
    table.overwrite(
        flagged_df.withColumn("quarantined", F.expr("if(broken_rules IS NULL, 0, 1)")),
        "quarantined",
    )

    violation_aggs = [
        F.expr(f"count_if(array_contains(broken_rules, '{name}')) AS {name}")
        for name in rules
    ]
    totals = table.read().agg(F.expr("count(*) AS checked_rows"), *violation_aggs)
    return totals.unpivot("checked_rows", list(rules), "rule_name", "bad_rows").select(
        "rule_name", "checked_rows", "bad_rows"
    )


def audit_orphan_keys(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Find subscriber, period and service keys that a run references but that are not in a hub as of that run.

    Subscribers are loaded only from master data, and periods and services only from bills, so payments and
    tickets can reference keys that are missing from the vault.
    """
    feed_dfs = dict(zip(FEEDS, read_feeds(spark, source, *FEEDS, years=years)))
    batches = {
        feed: assign_batch_year(feed_dfs[feed], feed, years) for feed in EVENT_FEEDS
    }
    extracts = (
        feed_dfs[MASTER]
        .filter(years.include("snapshot_year"))
        .withColumnRenamed("snapshot_year", "run_year")
    )

    def count_rows_by_key(
        df: DataFrame, feed: str, key_type: str, column: str
    ) -> DataFrame:
        counts = df.filter(f"{column} IS NOT NULL").groupBy("run_year", column).count()
        labels = [f"'{feed}' AS feed", f"'{key_type}' AS kind"]
        return counts.selectExpr(
            "run_year",
            *labels,
            f"CAST({column} AS STRING) AS nkey",
            "count AS row_count",
        )

    foreign_keys = [
        *(
            count_rows_by_key(batches[feed], feed.name, "user", "user_id")
            for feed in EVENT_FEEDS
        ),
        count_rows_by_key(batches[PAYMENT], PAYMENT.name, "period", "billing_period"),
        count_rows_by_key(batches[ISSUE], ISSUE.name, "service", "service"),
    ]
    parent_keys = [
        count_rows_by_key(extracts, MASTER.name, "user", "user_id"),
        count_rows_by_key(batches[BILLING], BILLING.name, "period", "billing_period"),
        count_rows_by_key(batches[BILLING], BILLING.name, "service", "service"),
    ]
    hub_keys = (
        union_all(parent_keys)
        .groupBy("kind", "nkey")
        .agg(F.expr("min(run_year) AS held_since"))
    )
    joined_df = union_all(foreign_keys).join(hub_keys, ["kind", "nkey"], "left")
    orphans = joined_df.filter("held_since IS NULL OR held_since > run_year")
    return orphans.select("run_year", "feed", "kind", "nkey", "row_count")
