"""Staging steps shared by all vault loads: prepare the input, and add surrogate keys and hashdiffs to the output.

Loads shuffle the narrow business keys; hashes are computed only at write time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.functions.calendar import Years, year_month, year_start
from annalake.functions.keys import digest
from annalake.functions.periods import period_month, period_year
from annalake.ods.master import get_yearly_profiles
from annalake.sources.feeds import BILLING, ISSUE, MASTER, Feed
from annalake.vault.model import Entity, VaultTable


def with_derived_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Derive the business key and attribute columns that the feed does not provide directly."""
    if feed is BILLING:
        return df.withColumns(
            {"billing_year": period_year(), "billing_year_month": period_month()}
        )
    if feed is MASTER:
        return df.withColumns(
            {
                "reg_year_month": year_month("registered_at"),
                "reg_year": F.year("registered_at"),
            }
        )
    if feed is ISSUE:
        return df.withColumnRenamed("hashsum", "issue_nkey")
    return df


def extract_observations(
    table: VaultTable, df: DataFrame, years: Years, *extra_cols: str
) -> DataFrame:
    """Select the table's business keys, attributes, lineage, ``run_year`` and ``extra_cols`` from feed rows.

    ``df`` holds batch rows or master history versions. Rows with a null single-column key are dropped;
    in a composite key, null is treated as a regular value.
    """
    df = with_derived_columns(
        get_yearly_profiles(df, years) if table.feed is MASTER else df, table.feed
    )
    if len(table.identity) == 1:
        df = df.filter(f"{table.identity[0]} IS NOT NULL")
    if table.rejects_periods:
        df = df.filter("billing_year IS NOT NULL")
    attribute_exprs = [
        f"{source_col} AS {target_col}"
        for target_col, source_col in table.attributes.items()
    ]
    eff_dt_exprs = [f"{table.starts_at} AS eff_dt"] if table.starts_at else []
    return df.selectExpr(
        *table.business_columns,
        *attribute_exprs,
        *table.lineage,
        "run_year",
        *eff_dt_exprs,
        *extra_cols,
    )


def deduplicate_per_year(table: VaultTable, observations_df: DataFrame) -> DataFrame:
    """Deduplicate undated observations by key, year and source system to avoid sorting skewed keys."""
    if table.follows_records:
        return observations_df
    group_cols = [column for column in observations_df.columns if column != "load_dttm"]
    return observations_df.groupBy(*group_cols).agg(
        F.expr("min(load_dttm) AS load_dttm")
    )


def with_effective_date(table: VaultTable, observations_df: DataFrame) -> DataFrame:
    """Set ``eff_dt`` to the start of the batch year if the table has no event time column."""
    return (
        observations_df
        if table.starts_at
        else observations_df.withColumn("eff_dt", year_start("run_year"))
    )


def surrogate_key(entity: Entity) -> Column:
    """Hash the entity's business key into a surrogate key that is consistent across tables."""
    return digest(*entity.columns).alias(entity.key)


def content_columns(table: VaultTable) -> list[str]:
    """Return the non-derived stored columns: business keys, attributes, lineage and ``eff_dt``."""
    return [*table.business_columns, *table.attributes, *table.lineage, "eff_dt"]


def to_stored_schema(table: VaultTable, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project ``df`` to the stored schema: surrogate keys, content columns, ``extra_cols`` and hashdiff."""
    link_key = (
        [digest(*table.business_columns).alias("link_key")]
        if len(table.partners) > 1
        else []
    )
    hashdiff = [digest(*table.attributes).alias("hashsum")] if table.attributes else []
    hub_keys = [
        entity.key if entity.key in df.columns else surrogate_key(entity)
        for entity in table.entities
    ]
    return df.select(
        *link_key, *hub_keys, *content_columns(table), *extra_cols, *hashdiff
    )
