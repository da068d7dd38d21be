"""Device history reports: holder and IP address timelines, address conflicts and late-arriving corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.ods.batches import read_batches
from annalake.operators.combine import null_safe_join
from annalake.operators.temporal import (
    explode_to_year_ends,
    intersect_versions,
    overlaps,
)
from annalake.plans import reuse
from annalake.session import materialize
from annalake.sources.feeds import TRAFFIC
from annalake.sources.tables import Warehouse
from annalake.vault import holders
from annalake.vault.model import LINK_DEVICE_USER, SAT_DEVICE


def device_timeline(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Intersect the validity intervals of each device's holder and IP address histories into one timeline."""
    holder_history, address_history = reuse.get_or_build_histories(
        spark, source, years, folder, LINK_DEVICE_USER, SAT_DEVICE
    )
    return intersect_versions(holder_history, address_history, ["device_id"])


def address_versions_by_holder(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Count IP address versions per start year and subscriber, attributing each device to its year-end holder."""
    holder_history, address_history = reuse.get_or_build_histories(
        spark, source, years, folder, LINK_DEVICE_USER, SAT_DEVICE
    )
    year_end_holders = explode_to_year_ends(
        holder_history.filter("user_id IS NOT NULL"), years
    ).select("device_id", "run_year", "user_id")
    address_versions = address_history.withColumn("run_year", F.year("eff_dt"))
    return (
        null_safe_join(address_versions, year_end_holders, ["device_id", "run_year"])
        .groupBy("run_year", "user_id")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("count(DISTINCT device_id) AS devices"),
            F.expr("count(DISTINCT device_ip_addr) AS addresses"),
        )
    )


def address_conflicts(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Find device pairs that had the same IP address at the same time, with the overlap count and time range."""
    (address_history,) = reuse.get_or_build_histories(
        spark, source, years, folder, SAT_DEVICE
    )
    return (
        overlaps(
            address_history.filter("device_ip_addr IS NOT NULL"),
            ["device_ip_addr"],
            "device_id",
        )
        .selectExpr(
            "*",
            "least(earlier, later) AS device_a",
            "greatest(earlier, later) AS device_b",
        )
        .groupBy("device_ip_addr", "device_a", "device_b")
        .agg(
            F.expr("count(*) AS conflicts"),
            F.expr("min(eff_dt) AS first_at"),
            F.expr("max(exp_dt) AS last_at"),
        )
    )


def device_holder_late_repair(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
    grace_hours: int = 48,
) -> DataFrame:
    """Write the holder history from on-time records, merge in late-arriving records, and return the changes.

    A record is late if it was loaded more than ``grace_hours`` after its event time. A version's ``outcome``
    is 'added', 'removed' or 'end_moved'. After the merge, the stored history matches a full rebuild.
    """
    records = read_batches(spark, source, TRAFFIC, years)
    is_late = F.expr(f"load_dttm > timestamp_src + INTERVAL {grace_hours} HOURS")
    table = Warehouse(spark, folder).table(holders.HOLDER_HISTORY)
    holders.rebuild_history(
        table, holders.extract_holder_observations(records.filter(~is_late))
    )

    late_observations = materialize(
        holders.extract_holder_observations(records.filter(is_late))
    )
    changes = materialize(
        holders.compute_history_changes(
            table, holders.extract_holder_observations(records), late_observations
        )
    )
    holders.apply_history_changes(table, changes)
    outcome_expr = "CASE WHEN old_exp_dt IS NULL THEN 'added' WHEN new_exp_dt IS NULL THEN 'removed' ELSE 'end_moved' END"
    return changes.selectExpr(
        "device_id",
        "user_id",
        "eff_dt",
        f"{outcome_expr} AS outcome",
        "old_exp_dt",
        "new_exp_dt",
    )
