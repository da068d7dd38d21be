"""Accounts receivable reports: subscriber balances, bill settlement and unbilled usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years, month_start, year_month
from annalake.functions.periods import period_month
from annalake.functions.units import sum_money
from annalake.ods.batches import deduplicate_across_batches, listed_users, read_batches
from annalake.operators.combine import union_all
from annalake.operators.running import with_running_aggregates
from annalake.operators.skew import KeySkewProfile, detect_skewed_keys
from annalake.sources.feeds import BILLING, PAYMENT, TRAFFIC


def build_ledger_entries(
    bill_batches: DataFrame, payment_batches: DataFrame
) -> DataFrame:
    """Union the latest versions of bills and payments as ``billed`` or ``paid`` entries, dated by ``booked_at``."""
    bills = deduplicate_across_batches(bill_batches, BILLING, "amount", "created_at")
    payments = deduplicate_across_batches(
        payment_batches, PAYMENT, "user_id", "amount", "pay_date"
    )
    entries = [
        bills.selectExpr(*BILLING.key, "amount AS billed", "created_at AS booked_at"),
        payments.selectExpr("user_id", "amount AS paid", "pay_date AS booked_at"),
    ]
    return union_all(entries).filter("user_id IS NOT NULL")


def user_monthly_balance(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Return the billed total, paid total and running balance per subscriber and calendar month."""
    bills, payments = (
        read_batches(spark, source, feed, years) for feed in (BILLING, PAYMENT)
    )
    balance_window = Window.partitionBy("user_id").orderBy("month_start")
    return (
        build_ledger_entries(bills, payments)
        .groupBy("user_id", month_start("booked_at").alias("month_start"))
        .agg(sum_money("billed").alias("billed"), sum_money("paid").alias("paid"))
        .withColumn("balance", F.sum(F.expr("billed - paid")).over(balance_window))
    )


def bill_settlement(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Settle each subscriber's bills in FIFO order and return each bill's settlement time or outstanding amount."""
    bills, payments = (
        read_batches(spark, source, feed, years) for feed in (BILLING, PAYMENT)
    )
    user_skew = detect_skewed_keys(union_all([bills, payments]), ["user_id"])
    entries = (
        build_ledger_entries(bills, payments)
        .withColumn("amount", F.coalesce("billed", "paid"))
        .filter("amount > 0")
    )
    return user_skew.apart(_settle_bills_fifo, entries)


def _settle_bills_fifo(users: KeySkewProfile, entries: DataFrame) -> DataFrame:
    """Allocate payments to bills in FIFO order by comparing their running totals.

    Each bill or payment covers an interval of its own running total. A fully paid bill is settled by the
    last payment whose interval starts before the bill's interval ends.
    """
    # Break ties between payments with the same timestamp by amount, so that task retries are deterministic.
    running_totals = with_running_aggregates(
        entries.withColumn("is_bill", F.expr("billed IS NOT NULL")),
        keys=users,
        order=[
            F.asc_nulls_last(column)
            for column in ("booked_at", "billing_period", "service", "tariff", "amount")
        ],
        aggregates={"billed": F.sum, "paid": F.sum},
    )
    interval_boundaries = running_totals.withColumns(
        {
            "position": F.expr("if(is_bill, billed, paid - amount)"),
            "paid": F.expr("if(is_bill, NULL, paid)"),
            "paid_at": F.expr("if(is_bill, NULL, booked_at)"),
        }
    )
    forward_filled = with_running_aggregates(
        interval_boundaries,
        keys=users,
        order=["position", F.desc("is_bill")],
        aggregates={"paid": F.max, "paid_at": F.max},
    )
    return forward_filled.filter("is_bill").selectExpr(
        *BILLING.key,
        "booked_at AS created_at",
        "amount",
        "CAST(greatest(least(billed - coalesce(paid, 0), amount), 0) AS DECIMAL(18, 2)) AS open_amount",
        "if(paid >= billed, paid_at, NULL) AS settled_at",
    )


def unbilled_usage(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Find months in which a subscriber had usage but no bill, and flag whether they are in that year's master data."""
    monthly_usage = (
        read_batches(spark, source, TRAFFIC, years)
        .filter("user_id IS NOT NULL")
        .select(*TRAFFIC.key)
        .distinct()
        .groupBy("user_id", month_start("timestamp_src").alias("month_start"))
        .agg(F.expr("count(*) AS record_cnt"))
        .withColumns(
            {"month": year_month("month_start"), "run_year": F.year("month_start")}
        )
    )
    billed_months = (
        read_batches(spark, source, BILLING, years)
        .select("user_id", period_month().alias("month"))
        .distinct()
    )
    registered_users = listed_users(spark, source, years).withColumn(
        "listed", F.lit(True)
    )
    return (
        monthly_usage.join(billed_months, ["user_id", "month"], "left_anti")
        .join(registered_users, ["user_id", "run_year"], "left")
        .selectExpr(
            "user_id", "month_start", "record_cnt", "listed IS NOT NULL AS listed"
        )
    )
