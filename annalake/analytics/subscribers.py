"""Subscriber reports: change feed, cohort retention, point-in-time table and top users by traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.functions.units import safe_divide
from annalake.ods.batches import (
    select_yearly_extracts,
    read_batches,
    aggregate_record_volumes,
)
from annalake.ods.master import MASTER_ATTRIBUTES
from annalake.operators.combine import null_safe_join, union_with_label
from annalake.plans import reuse
from annalake.sources.feeds import MASTER, TRAFFIC
from annalake.sources.tables import Warehouse
from annalake.vault.model import SAT_USER_MDM, SAT_USER_PROP


def master_change_feed(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Derive CDC events from the full extracts: 'joined', 'left', 'returned' and 'changed' (with changed columns)."""
    extracts = select_yearly_extracts(
        MASTER.read(spark, source), years, "hashsum", *MASTER_ATTRIBUTES
    )
    user_window = Window.partitionBy("user_id").orderBy("run_year")
    with_adjacent_years = extracts.withColumns(
        {
            "before": F.lag(F.struct("run_year", "hashsum", *MASTER_ATTRIBUTES)).over(
                user_window
            ),
            "next_year": F.lead("run_year", default=years.last + 1).over(user_window),
        }
    )
    upsert_event_expr = (
        "CASE WHEN before IS NULL THEN 'joined' WHEN before.run_year < run_year - 1 THEN 'returned' "
        "WHEN before.hashsum != hashsum THEN 'changed' END"
    )
    delete_event_expr = "if(next_year > run_year + 1, 'left', NULL)"
    changed_column_exprs = ", ".join(
        f"if(before.{column} <=> {column}, NULL, '{column}')"
        for column in MASTER_ATTRIBUTES
    )
    return (
        with_adjacent_years.selectExpr(
            "user_id",
            f"stack(2, run_year, {upsert_event_expr}, run_year + 1, {delete_event_expr}) AS (snapshot_year, event)",
            f"concat_ws(',', {changed_column_exprs}) AS changed_columns",
        )
        .filter("event IS NOT NULL")
        .withColumn(
            "changed_columns", F.expr("if(event = 'changed', changed_columns, NULL)")
        )
    )


def cohort_retention(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Compute yearly retention for subscriber cohorts, defined by first extract year and initial legal type."""
    presence_patterns = (
        select_yearly_extracts(MASTER.read(spark, source), years, "legal_type")
        .groupBy("user_id")
        .agg(
            F.expr("min_by(legal_type, run_year) AS legal_type"),
            F.expr("sort_array(collect_set(run_year)) AS seen"),
        )
        .groupBy("legal_type", "seen")
        .agg(F.expr("count(*) AS users"))
    )
    return (
        presence_patterns.selectExpr(
            "*",
            "seen[0] AS cohort_year",
            f"explode(sequence(seen[0], {years.last})) AS snapshot_year",
        )
        .groupBy("cohort_year", "legal_type", "snapshot_year")
        .agg(
            F.expr("sum(users) AS cohort_size"),
            F.expr(
                "sum(if(array_contains(seen, snapshot_year), users, 0)) AS listed_users"
            ),
            F.expr(
                "sum(if(get(seen, snapshot_year - cohort_year) = snapshot_year, users, 0)) AS unbroken_users"
            ),
        )
        .withColumn("retention", safe_divide("listed_users", "cohort_size"))
    )


def user_point_in_time(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Write and return the point-in-time (PIT) table, with one row per subscriber and month end.

    Each row holds the ``eff_dt`` of the status, contact and profile versions valid at that time, so reports
    can query those histories with equi-joins instead of range joins.
    """
    profiles = reuse.get_or_build_master_history(spark, source, years, folder)
    status, contacts = reuse.get_or_build_histories(
        spark, source, years, folder, SAT_USER_MDM, SAT_USER_PROP
    )
    histories = {
        "mdm_eff_dt": status,
        "prop_eff_dt": contacts,
        "profile_eff_dt": profiles.filter("del_ind = 0"),
    }
    # Including tombstones, the master history covers each subscriber without gaps from their first year onwards.
    all_histories = {**histories, "registered": profiles}
    versions = union_with_label(
        "history",
        {name: df["user_id", "eff_dt", "exp_dt"] for name, df in all_histories.items()},
    )

    def month_index_expr(timestamp_expr: str) -> str:
        return f"year({timestamp_expr}) * 12 + month({timestamp_expr}) - 1"

    month_ranges = versions.selectExpr(
        "*",
        f"greatest({month_index_expr('eff_dt + INTERVAL 0.999999 SECONDS')}, {years.first * 12}) AS first_month",
        f"least({month_index_expr('exp_dt + INTERVAL 1 SECOND')}, {(years.last + 1) * 12}) - 1 AS last_month",
    )
    next_month_expr = (
        "make_date(CAST((month + 1) DIV 12 AS INT), (month + 1) % 12 + 1, 1)"
    )
    # Few versions per subscriber can span a month end, so repartition before the explode to keep the shuffle small.
    snapshots = (
        month_ranges.filter("first_month <= last_month")
        .repartition("user_id")
        .withColumn("month", F.expr("explode(sequence(first_month, last_month))"))
        .groupBy("user_id", "month")
        .agg(
            *(
                F.expr(f"max(if(history = '{name}', eff_dt, NULL)) AS {name}")
                for name in all_histories
            )
        )
        .filter("registered IS NOT NULL")
        .selectExpr(
            "user_id",
            f"CAST({next_month_expr} AS TIMESTAMP_NTZ) - INTERVAL 1 SECOND AS as_of_dt",
            *histories,
        )
    )
    table = Warehouse(spark, folder).table("pit_user")
    table.overwrite(snapshots)
    return table.read()


def top_traffic_users(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS, places: int = 10
) -> DataFrame:
    """Return the top registered subscribers by traffic per district and year, with their share of the total."""
    user_volumes = (
        aggregate_record_volumes(read_batches(spark, source, TRAFFIC, years))
        .groupBy("run_year", "user_id")
        .agg(F.expr("coalesce(sum(total_bytes), 0) AS total_bytes"))
        .join(
            select_yearly_extracts(MASTER.read(spark, source), years, "district"),
            ["run_year", "user_id"],
        )
    )
    group_keys = ["run_year", "district"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("total_bytes"), "user_id"
    )
    # Spark applies the rank limit before the shuffle, so no single task has to rank a large district in full.
    top_users = user_volumes.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(f"place <= {places}")
    district_totals = user_volumes.groupBy(*group_keys).agg(
        F.expr("sum(CAST(total_bytes AS DECIMAL(19, 0))) AS area_bytes")
    )
    volume_share = safe_divide("total_bytes", "area_bytes").alias("volume_share")
    return null_safe_join(top_users, district_totals, group_keys).select(
        *group_keys, "place", "user_id", "total_bytes", volume_share
    )
