"""Jobs that load a single ODS table and return its stored contents."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years, year_start
from annalake.ods.batches import (
    flag_batch_duplicates,
    assign_batch_year,
    get_dedup_order,
    read_batches,
)
from annalake.ods.loads import load_events, load_feed, ods_name, read_ods
from annalake.operators.combine import null_safe_join
from annalake.operators.duplicates import flag_duplicates
from annalake.plans.flows import build_ods_flow
from annalake.plans.runs import run_flow
from annalake.sources.changes import collect_run_years
from annalake.sources.feeds import BILLING, ISSUE, MASTER, PAYMENT, TRAFFIC, Feed
from annalake.sources.tables import Warehouse


def ods_payment(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Load payments by year, flagging all but the latest posting of each document as duplicates."""
    return _load_events(spark, source, years, folder, PAYMENT)


def ods_billing(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Load bills by year, flagging all but the latest version of each bill as duplicates."""
    return _load_events(spark, source, years, folder, BILLING)


def ods_traffic(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Load usage rows by year, flagging all but the largest reading of each record as duplicates."""
    return _load_events(spark, source, years, folder, TRAFFIC)


def ods_issue(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Load tickets by the year of their latest timestamp. Duplicates stay flagged only in a ticket's last year."""
    return _load_events(spark, source, years, folder, ISSUE)


def ods_issue_superseded(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Flag duplicates like ``ods_issue``, but later years supersede earlier ones, leaving one live row per ticket."""
    batches = read_batches(spark, source, ISSUE, years)
    flagged = flag_duplicates(
        batches, ISSUE.key, [F.desc("run_year"), *get_dedup_order(ISSUE)]
    )
    return flagged.select(
        *ISSUE.columns, year_start("run_year").alias("tech_dt"), "del_ind"
    )


def ods_mdm_user(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Load the subscriber master data history, with a tombstone for each deletion."""
    warehouse = Warehouse(spark, folder)
    run_flow(warehouse, build_ods_flow(source, [MASTER]), years)
    return read_ods(warehouse, MASTER)


def ods_late_reload(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the bills whose live row changes after backfilling rows that arrived after their batch year.

    The table is first loaded from the on-time rows. Then only the partitions with late-arriving rows are
    reloaded; files in other partitions are left untouched.
    """
    table = Warehouse(spark, folder).stamped(asdict(years)).table(ods_name(BILLING))
    bills = BILLING.read(spark, source)
    is_late = F.expr("year(load_dttm) > year(created_at)")
    load_events(table, bills.filter(~is_late), BILLING, years)
    before_reload = table.read()

    batches = assign_batch_year(bills, BILLING, years)
    late_years = collect_run_years(batches.filter(is_late))
    is_reloaded = F.col("run_year").isin(late_years)
    table.replace_partitions(
        flag_batch_duplicates(batches.filter(is_reloaded), BILLING),
        "run_year",
        late_years,
    )

    # Only a late row can become the new live row, so live rows that arrived on time need no comparison.
    join_keys = ["run_year", *BILLING.key]
    old_bills = before_reload.filter(is_reloaded).filter("del_ind = 0")
    new_bills = table.read().filter(is_reloaded & is_late).filter("del_ind = 0")
    joined = null_safe_join(
        new_bills.selectExpr(
            *join_keys, "amount AS new_amount", "created_at AS new_created_at"
        ),
        old_bills.selectExpr(
            *join_keys, "amount AS old_amount", "created_at AS old_created_at"
        ),
        join_keys,
        "left",
    )
    return joined.filter(
        "NOT (old_amount <=> new_amount AND old_created_at <=> new_created_at)"
    ).selectExpr(
        *join_keys,
        "if(old_created_at IS NULL, 'added', 'replaced') AS outcome",
        "old_amount",
        "old_created_at",
        "new_amount",
        "new_created_at",
    )


def _load_events(
    spark: SparkSession, source: str, years: Years, folder: str | None, feed: Feed
) -> DataFrame:
    """Load and return an event table. Its partitions are independent, so any years can be loaded in any order."""
    warehouse = Warehouse(spark, folder)
    load_feed(warehouse.stamped(asdict(years)), years, feed, source)
    return read_ods(warehouse, feed)
