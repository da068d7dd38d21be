"""Fact table inputs, read from the stored vault or directly from the feeds. Both produce the same fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import Years, year_end, year_start
from annalake.mart.measures import PROFILE, Activity, known_periods
from annalake.ods.batches import (
    VARIANT,
    assign_batch_year,
    live_rows,
    aggregate_record_volumes,
)
from annalake.ods.master import build_master_versions, get_yearly_profiles
from annalake.operators.temporal import explode_to_year_ends, join_valid_at
from annalake.session import materialize
from annalake.sources.feeds import (
    BILLING,
    FEEDS,
    ISSUE,
    MASTER,
    PAYMENT,
    TRAFFIC,
    EventFeed,
    read_feeds,
)
from annalake.sources.histories import start_year_expr
from annalake.sources.tables import Warehouse
from annalake.vault import model
from annalake.vault.staging import with_derived_columns

# Vault tables used to build the fact table. The business keys of bills and usage records already include the
# subscriber and period, so their links are redundant and those joins, the largest ones, are skipped.
FACT_INPUTS = (
    model.SAT_TRAFFIC_PROP,
    model.SAT_BILLING_PROP,
    model.SAT_BILLING_PER,
    model.SAT_PAYMENT_PROP,
    model.LINK_PAYMENT_USER,
    model.LINK_PAYMENT_PERIOD,
    model.SAT_ISSUE_PROP,
    model.LINK_ISSUE_USER,
    model.HUB_USER,
    model.LINK_USER_PROFILE,
    model.SAT_USER_MDM,
)


def read_feed_activity(
    spark: SparkSession, source: str, years: Years, grace_days: int | None = None
) -> Activity:
    """Read the activity for ``years`` without writing any tables, for reports that need no warehouse.

    If ``grace_days`` is set, a single pass produces two variants: 'final', with all events, and 'punctual', with
    only the events delivered within that many days of the end of their run year.
    """
    feed_dfs = dict(zip(FEEDS, read_feeds(spark, source, *FEEDS, years=years)))

    def get_batches(feed: EventFeed) -> DataFrame:
        df = assign_batch_year(feed_dfs[feed], feed, years)
        if grace_days is None:
            return df
        is_on_time = F.col("load_dttm") < year_start("run_year + 1") + F.expr(
            f"INTERVAL {grace_days} DAYS"
        )
        variants = F.when(is_on_time, F.lit(["final", "punctual"])).otherwise(
            F.lit(["final"])
        )
        return df.withColumn(VARIANT, F.explode(variants))

    bills = get_batches(BILLING)
    profiles = with_derived_columns(
        get_yearly_profiles(build_master_versions(feed_dfs[MASTER], years), years),
        MASTER,
    )
    return Activity(
        bills=live_rows(bills, BILLING, "amount"),
        payments=live_rows(
            get_batches(PAYMENT), PAYMENT, "user_id", "billing_period", "amount"
        ),
        tickets=live_rows(get_batches(ISSUE), ISSUE, "user_id", "start_time"),
        usage=aggregate_record_volumes(get_batches(TRAFFIC)),
        profiles=profiles.select("run_year", "user_id", *PROFILE),
        periods=materialize(known_periods(bills)),
    )


def activity_in_vault(warehouse: Warehouse, years: Years) -> Activity:
    """Read the satellite versions created by each run, joined to the links valid at that run's last second."""

    def read_year_end_versions(table: model.VaultTable) -> DataFrame:
        versions = warehouse.read(table.name)
        return versions.filter(
            f"end_year > {years.first} AND {start_year_expr(versions)} <= {years.last}"
        )

    def read_new_versions(table: model.VaultTable, *columns: str) -> DataFrame:
        versions = (
            warehouse.table(table.name)
            .read_unamended()
            .filter(years.include("run_year"))
        )
        return versions.selectExpr("run_year", *table.identity, *columns)

    def join_as_of_year_end(df: DataFrame, *tables: model.VaultTable) -> DataFrame:
        for table in tables:
            versions = read_year_end_versions(table).select(
                *table.identity, *table.tracked, "eff_dt", "exp_dt"
            )
            df = join_valid_at(df, versions, table.identity, year_end("run_year"))
        return df

    usage = warehouse.read(model.SAT_TRAFFIC_PROP.name).filter(
        years.include("run_year")
    )
    users = explode_to_year_ends(
        warehouse.read(model.HUB_USER.name).select("user_id", "eff_dt"), years, end=None
    )
    periods = warehouse.read(model.SAT_BILLING_PER.name)
    return Activity(
        bills=read_new_versions(model.SAT_BILLING_PROP, "billing_sum_rub AS amount"),
        payments=join_as_of_year_end(
            read_new_versions(model.SAT_PAYMENT_PROP, "payment_sum_rub AS amount"),
            model.LINK_PAYMENT_USER,
            model.LINK_PAYMENT_PERIOD,
        ),
        tickets=join_as_of_year_end(
            read_new_versions(model.SAT_ISSUE_PROP, "issue_start_dttm AS start_time"),
            model.LINK_ISSUE_USER,
        ),
        usage=usage.selectExpr(
            "run_year", "user_id", "traffic_in_b + traffic_out_b AS total_bytes"
        ),
        profiles=join_as_of_year_end(
            users.drop("eff_dt"), model.LINK_USER_PROFILE, model.SAT_USER_MDM
        )
        .withColumnRenamed("premial_type", "is_vip")
        .select("run_year", "user_id", *PROFILE),
        periods=periods.selectExpr(
            "billing_period", "billing_year", "run_year AS known_since"
        ),
    )
