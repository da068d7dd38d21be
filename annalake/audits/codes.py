"""Audits of source strings that the loads use as is: billing periods, codes and the master data change hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.functions.periods import intended_month, period_month
from annalake.functions.units import sum_money
from annalake.ods.batches import select_yearly_extracts, live_rows, read_batches
from annalake.ods.master import MASTER_ATTRIBUTES
from annalake.operators.combine import union_with_label
from annalake.sources.feeds import BILLING, MASTER, PAYMENT, read_feeds
from annalake.vault import model

TEXT_CODE_HUBS = (
    model.HUB_SEGMENT,
    model.HUB_DISTR,
    model.HUB_BILLING_MODE,
    model.HUB_TARIFF,
    model.HUB_SERVICE,
    model.HUB_PAYMENT_DOC_TYPE,
)


def audit_period_repairs(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Report each invalid billing period with its inferred month and the live amount excluded from the fact table."""
    live_rows_by_feed = {
        feed.name: live_rows(
            read_batches(spark, source, feed, years), feed, "billing_period", "amount"
        )
        for feed in (BILLING, PAYMENT)
    }
    return (
        union_with_label("feed", live_rows_by_feed)
        .filter(period_month().isNull())
        .groupBy("feed", "billing_period")
        .agg(
            intended_month().alias("intended_month"),
            F.expr("count(*) AS row_count"),
            sum_money("amount").alias("total_amount"),
        )
    )


def audit_code_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Find codes that differ from a more frequent spelling only in case or surrounding spaces.

    Each variant gets its own hub key, which splits a dimension's totals.
    """
    feeds = (MASTER, BILLING, PAYMENT)
    feed_dfs = dict(zip(feeds, read_feeds(spark, source, *feeds)))
    codes = {
        hub.owner.name: feed_dfs[hub.feed].selectExpr(f"{hub.owner.columns[0]} AS nkey")
        for hub in TEXT_CODE_HUBS
    }
    spellings = (
        union_with_label("hub", codes)
        .groupBy("hub", "nkey")
        .agg(F.expr("count(*) AS row_count"), F.expr("lower(trim(nkey)) AS code"))
    )
    most_frequent = spellings.groupBy("hub", "code").agg(
        F.expr("max(struct(row_count, nkey)).nkey AS usual_nkey")
    )
    return (
        spellings.join(most_frequent, ["hub", "code"])
        .filter("nkey != usual_nkey")
        .drop("code")
    )


def audit_master_hashes(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Check, per year, whether changes in the master data hash match changes in the attributes it covers.

    The master history relies on the hash for change detection, so it loses a 'missed_change' and stores an
    'empty_change' as a redundant version.
    """
    extracts = select_yearly_extracts(
        MASTER.read(spark, source), years, "hashsum", *MASTER_ATTRIBUTES
    )
    user_window = Window.partitionBy("user_id").orderBy("run_year")
    finding_expr = (
        "if(before.attributes <=> attributes, if(before.hashsum = hashsum, 'unchanged', 'empty_change'), "
        "if(before.hashsum = hashsum, 'missed_change', 'changed')) AS finding"
    )
    return (
        extracts.withColumn("attributes", F.struct(*MASTER_ATTRIBUTES))
        .withColumn(
            "before",
            F.lag(F.struct("run_year", "hashsum", "attributes")).over(user_window),
        )
        .filter("before.run_year = run_year - 1")
        .groupBy(F.col("run_year").alias("snapshot_year"), F.expr(finding_expr))
        .agg(F.expr("count(*) AS user_cnt"))
    )
