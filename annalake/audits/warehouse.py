"""Audits of load outputs: validity interval integrity and amounts missing from the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, OPEN_END, Years, open_end
from annalake.functions.keys import digest
from annalake.functions.periods import period_month
from annalake.functions.units import sum_money, safe_divide
from annalake.legacy.flows import read_standalone_input
from annalake.legacy.loads import build_yearly_history
from annalake.mart.activity import read_feed_activity
from annalake.mart.measures import known_periods, build_yearly_fact
from annalake.mart.reports import totals_side_by_side
from annalake.ods.batches import listed_users, live_rows, read_batches
from annalake.operators.combine import union_all, union_with_label
from annalake.operators.running import with_running_aggregates
from annalake.operators.skew import KeySkewProfile, detect_skewed_keys
from annalake.plans import reuse
from annalake.session import materialize
from annalake.sources.feeds import BILLING, PAYMENT
from annalake.sources.tables import MissingTableError, Warehouse
from annalake.vault import model
from annalake.vault.loads import read_vault


def audit_fact_leakage(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Summarize each run's live bills and payments as included in the fact table ('counted') or by exclusion reason."""
    bills = read_batches(spark, source, BILLING, years)
    columns = ["user_id", "billing_period", "amount"]
    live_rows_by_feed = {
        feed.name: live_rows(batches, feed, *columns).select("run_year", *columns)
        for feed, batches in (
            (BILLING, bills),
            (PAYMENT, read_batches(spark, source, PAYMENT, years)),
        )
    }
    exclusion_reason = (
        F.when(F.isnull("user_id"), "no_user")
        .when(period_month().isNull(), "bad_period")
        .when(F.expr("known_since IS NULL OR known_since > run_year"), "unknown_period")
    )
    # Only two million strings are valid periods, so the broadcast size is bounded regardless of data volume.
    user_totals = (
        union_with_label("feed", live_rows_by_feed)
        .join(F.broadcast(known_periods(bills)), "billing_period", "left")
        .groupBy("run_year", "feed", "user_id", exclusion_reason.alias("fault"))
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(amount) AS amount"))
    )
    master_users = listed_users(spark, source, years).withColumn(
        "listing", F.lit("counted")
    )
    return (
        user_totals.join(master_users, ["run_year", "user_id"], "left")
        .groupBy(
            "run_year",
            "feed",
            F.expr("coalesce(fault, listing, 'unlisted_user') AS fate"),
        )
        .agg(
            F.expr("sum(row_count) AS row_count"),
            sum_money("amount").alias("total_amount"),
        )
    )


def audit_late_arrivals(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS, wait_days: int = 7
) -> DataFrame:
    """Compare on-time totals with final totals that include late-arriving rows, per run, billing year and measure.

    An on-time run starts ``wait_days`` after the end of its year. If ``punctual_share`` is far from 1, the
    year is worth reloading.
    """
    totals = totals_side_by_side(
        build_yearly_fact(read_feed_activity(spark, source, years, wait_days)),
        ["punctual", "final"],
    )
    return totals.withColumn(
        "punctual_share", safe_divide("punctual_total", "final_total")
    )


def audit_history_integrity(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Count overlaps, gaps and open-version violations in four standard and two legacy history tables."""
    standard_tables = (
        model.SAT_DEVICE,
        model.LINK_DEVICE_USER,
        model.SAT_USER_PROP,
        model.SAT_USER_MDM,
    )
    table_versions = zip(
        standard_tables,
        reuse.get_or_build_histories(spark, source, years, folder, *standard_tables),
    )
    histories = {
        table.name: _select_validity_intervals(table, versions)
        for table, versions in table_versions
    }
    for table in (model.SAT_USER_MDM, model.LINK_PAYMENT_USER):
        versions = build_yearly_history(
            table, read_standalone_input(spark, source, table, years), years
        )
        histories[f"{table.name}_literal"] = _select_validity_intervals(table, versions)
    return count_history_violations(histories)


def audit_stored_histories(warehouse: Warehouse) -> DataFrame:
    """Count history violations in every vault table in a warehouse, regardless of the rules used to load it.

    Hub rows are treated as open-ended, so a duplicate hub key is reported in ``many_open``.
    """
    tables = [
        table
        for table in (*model.VAULT, model.SAT_BILLING_PER_CLOSING)
        if warehouse.table(table.name).exists
    ]
    if not tables:
        raise MissingTableError(f"{warehouse.root.url} holds no vault table")
    return count_history_violations(
        {
            table.name: _select_validity_intervals(table, read_vault(warehouse, table))
            for table in tables
        }
    )


def count_history_violations(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of violation counts per history.

    ``histories`` maps each name to a DataFrame with ``key``, ``eff_dt`` and ``exp_dt`` columns.

    Overlaps and multiple open versions cause join fan-out that inflates measures; gaps and missing open
    versions drop measures. Each version is compared with the maximum ``exp_dt`` of the key's preceding
    versions, ordered by ``eff_dt``.
    """
    versions = materialize(union_with_label("job", histories))
    violations_per_key = detect_skewed_keys(versions, ["key", "job"]).apart(
        _count_violations_per_key, versions
    )
    all_jobs = versions.sparkSession.range(1).select(
        F.explode(F.lit(list(histories))).alias("job")
    )
    return (
        union_all([violations_per_key, all_jobs])
        .groupBy("job")
        .agg(
            F.expr("coalesce(sum(versions), 0) AS versions"),
            F.expr("count(versions) AS key_cnt"),
            F.expr("count_if(open_versions > 1) AS many_open"),
            F.expr("count_if(open_versions = 0) AS none_open"),
            F.expr("coalesce(sum(overlap_cnt), 0) AS overlap_cnt"),
            F.expr("coalesce(sum(gap_cnt), 0) AS gap_cnt"),
        )
    )


def _count_violations_per_key(keys: KeySkewProfile, versions: DataFrame) -> DataFrame:
    intervals = versions.withColumn("reach", F.col("exp_dt"))
    running_max_df = with_running_aggregates(
        intervals, keys, ["eff_dt", "exp_dt"], {"reach": F.max}, include_current=False
    )
    return running_max_df.groupBy(*keys.columns).agg(
        F.expr("count(*) AS versions"),
        F.expr(f"count_if(exp_dt = {OPEN_END}) AS open_versions"),
        F.expr("count_if(eff_dt <= reach) AS overlap_cnt"),
        F.expr("count_if(eff_dt > reach + INTERVAL 1 SECOND) AS gap_cnt"),
    )


def _select_validity_intervals(
    table: model.VaultTable, versions: DataFrame
) -> DataFrame:
    key = (
        digest(*table.identity)
        if len(table.identity) > 1
        else F.col(table.identity[0]).cast("string")
    )
    exp_dt = open_end() if table.rule is model.LoadStrategy.HUB else F.col("exp_dt")
    return versions.select(key.alias("key"), "eff_dt", exp_dt.alias("exp_dt"))
