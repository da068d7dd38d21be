"""Device holder history that supports out-of-order usage records.

The yearly link only loads forward in time. This table has the same versions, but a late-arriving record
may split, shorten or delete them. Its ``run_year`` is the year in which a version is closed, so
a late record only affects the partitions from its own year onward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from annalake.functions.calendar import closing_year
from annalake.operators.skew import detect_skewed_keys
from annalake.operators.versions import (
    build_event_versions,
    drop_transient_versions,
    compute_late_arrival_changes,
)
from annalake.sources.changes import filter_from_earliest_year, upsert
from annalake.sources.tables import StoredTable

HOLDER_HISTORY = "device_holder_history"


def extract_holder_observations(traffic: DataFrame) -> DataFrame:
    """Extract the device, user and event time (``eff_dt``) from traffic batch rows."""
    valid_traffic = traffic.filter("device_id IS NOT NULL")
    return valid_traffic.selectExpr(
        "device_id", "user_id", "timestamp_src AS eff_dt", "run_year"
    )


def rebuild_history(table: StoredTable, observations: DataFrame) -> None:
    """Overwrite the history with versions built from ``observations``."""
    versions = build_event_versions(
        observations, detect_skewed_keys(observations, ["device_id"]), ["user_id"]
    )
    table.overwrite(
        _with_expiry(drop_transient_versions(versions), "exp_dt"), "run_year"
    )


def compute_history_changes(
    table: StoredTable, all_observations: DataFrame, new_observations: DataFrame
) -> DataFrame:
    """Compute the history changes caused by ``new_observations``, which ``all_observations`` must include."""
    stored_versions, recent_observations = (
        filter_from_earliest_year(df, new_observations, "eff_dt - INTERVAL 1 SECOND")
        for df in (table.read(), all_observations)
    )
    return compute_late_arrival_changes(
        stored_versions,
        recent_observations,
        new_observations,
        ["device_id"],
        ["user_id"],
    )


def apply_history_changes(table: StoredTable, changes: DataFrame) -> None:
    """Upsert the result of ``compute_history_changes``, writing only the affected versions."""
    upsert(
        table,
        ["device_id", "eff_dt"],
        _with_expiry(changes, "new_exp_dt"),
        stale=_with_expiry(changes, "old_exp_dt"),
    )


def _with_expiry(versions: DataFrame, expiry_column: str) -> DataFrame:
    dated_versions = versions.filter(f"{expiry_column} IS NOT NULL").selectExpr(
        "device_id", "user_id", "eff_dt", f"{expiry_column} AS exp_dt"
    )
    return dated_versions.withColumn("run_year", closing_year("exp_dt"))
