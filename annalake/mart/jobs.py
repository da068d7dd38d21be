"""Jobs that build the data mart, its individual measures and downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annalake.functions.calendar import BUSINESS_YEARS, Years, year_start
from annalake.mart import measures, reports
from annalake.mart.loads import CODE_DIMENSIONS, FACT, REGISTRATION_DIMENSION, read_fact
from annalake.mart.measures import MEASURES
from annalake.ods.batches import live_rows, read_batches, aggregate_record_volumes
from annalake.operators.combine import union_with_label
from annalake.plans import reuse
from annalake.plans.flows import build_mart
from annalake.sources.feeds import BILLING, ISSUE, PAYMENT, TRAFFIC


def dm_fact_year(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Load billed and paid amounts (in thousands), tickets and GiB per run, billing year and subscriber profile.

    Overwrites the partitions for ``years`` from the stored vault. The feeds are read only for years not yet
    loaded into the vault.
    """
    return read_fact(build_mart(spark, source, years, folder, [FACT]))


def dm_code_dimensions(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Fully refresh the segment, district and billing mode dimensions from their hubs and return their union."""
    warehouse = build_mart(spark, source, years, folder, [*CODE_DIMENSIONS])
    dimensions = {
        hub.owner.name: warehouse.read(name).toDF("dim_key", "dim_name", "load_dttm")
        for name, hub in CODE_DIMENSIONS.items()
    }
    return union_with_label("dimension", dimensions)


def dm_dim_reg_per(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Fully refresh the registration month dimension from the open versions of its satellite."""
    warehouse = build_mart(spark, source, years, folder, [REGISTRATION_DIMENSION])
    return warehouse.read(REGISTRATION_DIMENSION)


def measure_billing(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Sum bills in thousands per run, subscriber and billing year. A bill issued in two years counts in both runs."""
    return measures.aggregate_billing(
        live_rows(read_batches(spark, source, BILLING, years), BILLING, "amount")
    )


def measure_payment(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Sum payments in thousands per run, subscriber and billing year, for periods seen on any bill as of that run."""
    payments = live_rows(
        read_batches(spark, source, PAYMENT, years),
        PAYMENT,
        "user_id",
        "billing_period",
        "amount",
    )
    return measures.aggregate_payments(
        payments, measures.known_periods(read_batches(spark, source, BILLING, years))
    )


def measure_issue(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Count the distinct tickets opened per run and subscriber."""
    return measures.count_tickets(
        live_rows(
            read_batches(spark, source, ISSUE, years), ISSUE, "user_id", "start_time"
        )
    )


def measure_traffic(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Sum traffic in GiB per run and subscriber, exact to twelve decimal places."""
    return measures.aggregate_traffic(
        aggregate_record_volumes(read_batches(spark, source, TRAFFIC, years))
    )


def billing_calendar(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Return the billing years available to the fact table, each with the run in which it first appeared.

    A run's tickets and traffic are dropped if its own year is not in the calendar as of that run.
    """
    return measures.known_billing_years(
        measures.known_periods(read_batches(spark, source, BILLING, years))
    )


def user_year_measures(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the fact table's drill-down: all four measures per run, subscriber and billing year."""
    user_measures = measures.build_user_measures(
        reuse.get_or_build_activity(spark, source, years, folder)
    )
    return user_measures.select(
        year_start("run_year").alias("tech_dt"), "user_id", "billing_year", *MEASURES
    )


def mart_yearly_report(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Report the measures, collection rate and growth per billing year, segment and registration year."""
    registration_months = reuse.get_or_build_registration_months(
        spark, source, years, folder
    )
    return reports.yearly_report(
        reuse.get_or_build_fact(spark, source, years, folder), registration_months
    )


def mart_subtotals(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Cube the fact table over segment, district, billing mode and premium status within each billing year."""
    return reports.subtotals(reuse.get_or_build_fact(spark, source, years, folder))
