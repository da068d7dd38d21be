"""The four subscriber-level measures and their roll-up into the yearly fact table.

Bills and payments are attributed to the year of their billing period; tickets and traffic to the run year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.functions.calendar import year_end, year_start
from annalake.functions.periods import period_year
from annalake.functions.units import bytes_to_gib, to_thousands
from annalake.ods.batches import get_variant_keys
from annalake.operators.combine import union_all

MEASURES = (
    "billing_sum_rub_th",
    "payment_sum_rub_th",
    "issue_cnt",
    "traffic_amount_gb",
)
PROFILE = ("legal_type", "district", "billing_mode", "reg_year_month", "is_vip")
FACT_COLUMNS = ("tech_dt", "billing_year", *PROFILE, *MEASURES)


@dataclass(frozen=True)
class Activity:
    """Fact table inputs. All except ``periods`` have ``run_year`` and ``user_id``. The other columns are:

    bills, payments: ``billing_period`` and ``amount`` of each record counted in the run.
    tickets: ``start_time`` of each ticket in the run.
    usage: ``total_bytes`` of each usage record.
    profiles: the ``PROFILE`` columns of each subscriber in that year's extract.
    periods: one row per valid ``billing_period``, with its ``billing_year`` and first run year, ``known_since``.
    """

    bills: DataFrame
    payments: DataFrame
    tickets: DataFrame
    usage: DataFrame
    profiles: DataFrame
    periods: DataFrame


def known_periods(bills: DataFrame) -> DataFrame:
    """Return the valid billing periods, each with the run in which it first appeared on a bill."""
    periods = bills.groupBy("billing_period", *get_variant_keys(bills)).agg(
        F.expr("min(run_year) AS known_since")
    )
    return periods.withColumn("billing_year", period_year()).filter(
        "billing_year IS NOT NULL"
    )


def known_billing_years(periods: DataFrame) -> DataFrame:
    """Return the distinct billing years, each with the run in which it first appeared."""
    return periods.groupBy("billing_year", *get_variant_keys(periods)).agg(
        F.expr("min(known_since) AS known_since")
    )


def aggregate_billing(bills: DataFrame) -> DataFrame:
    """Sum bills in thousands per run, subscriber and billing year, excluding those with an unparseable period."""
    return _sum_thousands_per_user(
        bills.withColumn("billing_year", period_year()), "billing_sum_rub_th"
    )


def aggregate_payments(payments: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum payments in thousands per run, subscriber and billing year, for the periods known as of that run."""
    # There are only two million valid period strings, so the broadcast size is bounded regardless of data volume.
    joined = payments.join(
        F.broadcast(periods), ["billing_period", *get_variant_keys(periods)]
    )
    return _sum_thousands_per_user(
        joined.filter("known_since <= run_year"), "payment_sum_rub_th"
    )


def count_tickets(tickets: DataFrame) -> DataFrame:
    """Count the tickets opened within the run year, per run and subscriber."""
    opened = tickets.filter(
        F.col("start_time").between(year_start("run_year"), year_end("run_year"))
    )
    return (
        opened.filter("user_id IS NOT NULL")
        .groupBy(*_user_year_keys(tickets))
        .agg(F.expr("count(*) AS issue_cnt"))
    )


def aggregate_traffic(usage: DataFrame) -> DataFrame:
    """Sum GiB per run and subscriber. Bytes are summed as decimals, since one heavy user can overflow 64 bits."""
    grouped = usage.filter("user_id IS NOT NULL").groupBy(*_user_year_keys(usage))
    totals = grouped.agg(F.expr("sum(CAST(total_bytes AS DECIMAL(28, 0))) AS total"))
    return totals.select(
        *_user_year_keys(usage), bytes_to_gib("total").alias("traffic_amount_gb")
    )


def build_user_measures(activity: Activity) -> DataFrame:
    """Compute all four measures per run, subscriber and billing year, inner-joined to the subscriber's profile.

    Unioning and then aggregating the measures yields only the subscriber-years with activity and avoids
    a cross join of subscribers and years.
    """
    run_year_measures = union_all(
        [count_tickets(activity.tickets), aggregate_traffic(activity.usage)]
    )
    # Billing years have four digits, so the calendar is always small enough to broadcast.
    known_year_measures = (
        run_year_measures.withColumn("billing_year", F.col("run_year"))
        .join(
            F.broadcast(known_billing_years(activity.periods)),
            ["billing_year", *get_variant_keys(run_year_measures)],
        )
        .filter("known_since <= run_year")
    )
    monetary_measures = [
        aggregate_billing(activity.bills),
        aggregate_payments(activity.payments, activity.periods),
    ]
    # The aggregation and the join both reuse the partitioning by run and subscriber.
    return (
        union_all([*monetary_measures, known_year_measures])
        .repartition("run_year", "user_id")
        .groupBy(*_user_year_keys(run_year_measures), "billing_year")
        .agg(
            *(
                F.expr(f"coalesce(sum({measure}), 0) AS {measure}")
                for measure in MEASURES
            )
        )
        .join(activity.profiles, ["run_year", "user_id"])
    )


def build_yearly_fact(activity: Activity) -> DataFrame:
    """Sum the measures per run, billing year and profile; ``tech_dt`` is the start of the run year."""
    grouped = build_user_measures(activity).groupBy(
        "run_year", "billing_year", *PROFILE, *get_variant_keys(activity.bills)
    )
    return grouped.agg(*measure_sums()).withColumn("tech_dt", year_start("run_year"))


def measure_sums() -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.expr(f"sum({measure}) AS {measure}") for measure in MEASURES]


def _user_year_keys(df: DataFrame) -> list[str]:
    return ["run_year", "user_id", *get_variant_keys(df)]


def _sum_thousands_per_user(amounts: DataFrame, name: str) -> DataFrame:
    keys = [*_user_year_keys(amounts), "billing_year"]
    valid_amounts = amounts.filter("user_id IS NOT NULL AND billing_year IS NOT NULL")
    return valid_amounts.groupBy(*keys).agg(to_thousands("sum(amount)").alias(name))
