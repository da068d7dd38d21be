"""Billing reports that cover reissued bills, late-arriving data and tariff changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.functions.periods import period_month
from annalake.functions.units import sum_money
from annalake.ods.batches import live_rows, get_dedup_order, read_batches
from annalake.operators.duplicates import first_per_key
from annalake.operators.skew import detect_skewed_keys
from annalake.operators.versions import build_event_versions, drop_transient_versions
from annalake.sources.feeds import BILLING


def billing_restated(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Return revenue per month and service, both as booked and restated to count bills reissued in later years once."""

    def aggregate_by_bill(batches: DataFrame) -> DataFrame:
        agg_exprs = [
            "count(*) AS issues",
            "sum(amount) AS total",
            "max_by(amount, run_year) AS last",
        ]
        return (
            live_rows(batches, BILLING, "amount")
            .groupBy(*BILLING.key)
            .agg(*map(F.expr, agg_exprs))
        )

    valid_bills = read_batches(spark, source, BILLING, years).filter(
        period_month().isNotNull()
    )
    return (
        detect_skewed_keys(valid_bills, BILLING.key)
        .in_one_shuffle(valid_bills, aggregate_by_bill)
        .groupBy(period_month().alias("billing_year_month"), "service")
        .agg(
            F.expr("count(*) AS bills"),
            F.expr("count_if(issues > 1) AS reissued"),
            sum_money("total").alias("booked"),
            sum_money("last").alias("restated"),
        )
        .withColumn("overstated", F.expr("booked - restated"))
    )


def billing_as_known(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Return monthly bill counts and totals as known at each year end, through ``years.last + 1``.

    To avoid ranking the bills once per year end, this computes each bill's delta per load year and
    accumulates only the monthly sums of those deltas.
    """
    last_known_year = years.last + 1
    delivered = (
        read_batches(spark, source, BILLING, years)
        .withColumn("known_from", F.expr(f"greatest(year(load_dttm), {years.first})"))
        .filter(period_month().isNotNull() & F.expr(f"known_from <= {last_known_year}"))
    )
    monthly_deltas = (
        detect_skewed_keys(delivered, BILLING.key)
        .in_one_shuffle(delivered, _bill_revisions)
        .groupBy(period_month().alias("billing_year_month"), "known_from")
        .agg(
            F.expr("count_if(replaced IS NULL) AS added"),
            F.expr("sum(amount - coalesce(replaced, 0)) AS change"),
        )
    )
    return (
        monthly_deltas.withColumn(
            "known_year", F.expr(f"explode(sequence(known_from, {last_known_year}))")
        )
        .groupBy("known_year", "billing_year_month")
        .agg(F.expr("sum(added) AS bills"), sum_money("change").alias("billed"))
    )


def _bill_revisions(delivered: DataFrame) -> DataFrame:
    """Return the bill versions current at the end of their load year, with the previous amount as ``replaced``."""
    bill_window = Window.partitionBy(*BILLING.key).orderBy("known_from")
    return (
        first_per_key(
            delivered,
            [*BILLING.key, "known_from"],
            get_dedup_order(BILLING, ["amount"]),
        )
        .withColumn("latest_issue", F.max("created_at").over(bill_window))
        .filter("created_at = latest_issue")
        .withColumn("amount", F.expr("coalesce(amount, 0)"))
        .withColumn("replaced", F.lag("amount").over(bill_window))
    )


def bill_amount_history(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Build the SCD2 history of each bill's amount, including intra-year corrections the yearly load deduplicates."""
    bill_events = read_batches(spark, source, BILLING, years).selectExpr(
        *BILLING.key, "amount", "created_at AS eff_dt", "load_dttm"
    )
    versions = build_event_versions(
        bill_events,
        detect_skewed_keys(bill_events, BILLING.key),
        ["amount"],
        ties=["load_dttm", "amount"],
    )
    return drop_transient_versions(versions).drop("load_dttm")


def tariff_moves(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Count tariff changes and distinct subscribers per billing year, service and pair of old and new tariffs.

    A tariff change is a billed month whose tariff differs from that of the previous billed month.
    """
    bills = (
        read_batches(spark, source, BILLING, years)
        .withColumn("month", period_month())
        .dropna(subset=["user_id", "service", "tariff", "month"])
    )
    subscription_keys = ["user_id", "service"]

    def with_previous_tariff(df: DataFrame) -> DataFrame:
        monthly_bills = first_per_key(
            df, [*subscription_keys, "month"], [F.desc("created_at"), F.desc("tariff")]
        )
        return monthly_bills.withColumn(
            "from_tariff",
            F.lag("tariff").over(
                Window.partitionBy(subscription_keys).orderBy("month")
            ),
        )

    return (
        detect_skewed_keys(bills, subscription_keys)
        .in_one_shuffle(bills, with_previous_tariff)
        .filter("from_tariff != tariff")
        .selectExpr(
            "*", "CAST(month DIV 100 AS INT) AS billing_year", "tariff AS to_tariff"
        )
        .groupBy("billing_year", "service", "from_tariff", "to_tariff")
        .agg(F.expr("count(*) AS moves"), F.expr("count(DISTINCT user_id) AS user_cnt"))
    )
