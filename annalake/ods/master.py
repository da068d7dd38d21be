"""The SCD Type 2 history of the subscriber master data, built from yearly full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from annalake.functions.calendar import Years
from annalake.ods.batches import select_yearly_extracts
from annalake.operators.temporal import explode_to_year_ends
from annalake.operators.versions import build_snapshot_versions

# Subscriber attributes that the master data's change hash is expected to cover.
MASTER_ATTRIBUTES = (
    "legal_type",
    "district",
    "registered_at",
    "billing_mode",
    "is_vip",
)

# The ODS uses its own names for the validity columns.
VALIDITY_COLUMNS_TO_STORED = {"eff_dt": "eff_dttm", "exp_dt": "exp_dttm"}
VALIDITY_COLUMNS_FROM_STORED = {
    stored_name: name for name, stored_name in VALIDITY_COLUMNS_TO_STORED.items()
}


def build_master_versions(
    master_data: DataFrame, years: Years, open_versions: DataFrame | None = None
) -> DataFrame:
    """Merge the extracts for ``years`` into the versions that were open before those years.

    A new version is created when a subscriber first appears, reappears or has a different change hash. One
    tombstone (``del_ind`` 1) is created when a subscriber is deleted. Returns ``open_versions`` with updated
    expiry dates, plus the new versions.
    """
    return build_snapshot_versions(
        select_yearly_extracts(master_data, years),
        open_versions,
        ["user_id"],
        ["hashsum"],
        years,
    )


def get_yearly_profiles(versions: DataFrame, years: Years) -> DataFrame:
    """Return the version valid in each ``run_year`` for every subscriber in that year's extract."""
    return explode_to_year_ends(versions.filter("del_ind = 0"), years)
