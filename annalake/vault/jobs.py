"""Jobs that load a subset of the Data Vault directly from the source feeds and return the stored result.

Each job takes the source folder, the years to load and the warehouse folder. Hubs are returned with their
surrogate keys; satellites and links are returned by business key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from annalake.functions.calendar import BUSINESS_YEARS, Years, year_start
from annalake.functions.keys import digest
from annalake.ods.batches import live_rows, read_batches
from annalake.operators.combine import union_with_label
from annalake.plans.flows import build_vault_tables
from annalake.sources.feeds import BILLING
from annalake.sources.tables import Warehouse
from annalake.vault import model
from annalake.vault.loads import read_vault, read_versions
from annalake.vault.model import VaultTable
from annalake.vault.staging import surrogate_key


def keyed_billing_view(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Return live billing records with the surrogate keys and hashdiff that the vault stores for them."""
    bills_df = live_rows(
        read_batches(spark, source, BILLING, years), BILLING, "amount", "created_at"
    )
    return bills_df.select(
        year_start("run_year").alias("tech_dt"),
        *BILLING.key,
        "amount",
        "created_at",
        *map(
            surrogate_key,
            (model.BILL, model.USER, model.PERIOD, model.SERVICE, model.TARIFF),
        ),
        digest(*model.SAT_BILLING_PROP.attributes.values()).alias(
            "billing_prop_hashsum"
        ),
    )


def hub_user(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return one row per subscriber that has ever appeared in the master data."""
    return _build_and_read_table(spark, source, years, folder, model.HUB_USER)


def hub_payment(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return one row per payment document, effective from the year it first appears."""
    return _build_and_read_table(spark, source, years, folder, model.HUB_PAYMENT)


def hub_billing(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return one row per bill, keyed by subscriber, period, service and tariff."""
    return _build_and_read_table(spark, source, years, folder, model.HUB_BILLING)


def hub_traffic(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return one row per usage record."""
    return _build_and_read_table(spark, source, years, folder, model.HUB_TRAFFIC)


def hub_issue(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return one row per support ticket, deduplicated across deliveries."""
    return _build_and_read_table(spark, source, years, folder, model.HUB_ISSUE)


def hub_device(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return one row per device found in the usage records."""
    return _build_and_read_table(spark, source, years, folder, model.HUB_DEVICE)


def hub_master_codes(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the distinct segments, districts, billing modes and registration months in the master data."""
    hubs = model.MASTER_CODE_HUBS
    return _union_code_hubs(
        build_vault_tables(spark, source, years, folder, [*hubs.values()]), hubs
    )


def hub_event_codes(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the distinct tariffs, services, billing periods and document types in bills and payments."""
    hubs = model.EVENT_CODE_HUBS
    return _union_code_hubs(
        build_vault_tables(spark, source, years, folder, [*hubs.values()]), hubs
    )


def sat_user_mdm(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each subscriber's registration time and premium status; a change or deletion closes the version."""
    return _build_and_read_versions(
        spark, source, years, folder, model.SAT_USER_MDM, "load_dttm"
    )


def sat_reg_per(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the history of registration months; a version is closed when no subscriber references it."""
    return _build_and_read_versions(spark, source, years, folder, model.SAT_REG_PER)


def sat_user_prop(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each subscriber's account and phone history, derived from payments."""
    return _build_and_read_versions(spark, source, years, folder, model.SAT_USER_PROP)


def sat_device(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each device's IP address history, derived from usage records."""
    return _build_and_read_versions(spark, source, years, folder, model.SAT_DEVICE)


def sat_payment_prop(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each payment document's amount and timestamp, with one version per year it was posted."""
    return _build_and_read_versions(
        spark, source, years, folder, model.SAT_PAYMENT_PROP, "load_dttm"
    )


def sat_billing_prop(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each bill's amount and issue time, with one version per year it was issued."""
    return _build_and_read_versions(
        spark, source, years, folder, model.SAT_BILLING_PROP, "load_dttm"
    )


def sat_traffic_prop(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the incoming and outgoing bytes of each usage record."""
    return _build_and_read_versions(
        spark, source, years, folder, model.SAT_TRAFFIC_PROP, "load_dttm"
    )


def sat_issue_prop(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each ticket's timestamps, title and note, with a new version for each year they change."""
    return _build_and_read_versions(spark, source, years, folder, model.SAT_ISSUE_PROP)


def sat_billing_per(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the year and month of each billing period; unparseable periods go to the reject table."""
    return _build_and_read_versions(spark, source, years, folder, model.SAT_BILLING_PER)


def sat_billing_per_close_missing(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Like ``sat_billing_per``, but close a period's version when it is missing from a year's bills."""
    return _build_and_read_versions(
        spark, source, years, folder, model.SAT_BILLING_PER_CLOSING
    )


def link_device_user(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the history of device-to-subscriber assignments, derived from usage records."""
    return _build_and_read_versions(
        spark, source, years, folder, model.LINK_DEVICE_USER
    )


def link_user_profile(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each subscriber's segment, district, billing mode and registration month per master data version."""
    return _build_and_read_versions(
        spark, source, years, folder, model.LINK_USER_PROFILE
    )


def link_traffic_user(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the link from each usage record to its subscriber, with both surrogate keys."""
    return _build_and_read_table(spark, source, years, folder, model.LINK_TRAFFIC_USER)


def link_payment(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each payment's subscriber, type and period links; a change in a later posting closes the old link."""
    links = model.PAYMENT_LINKS
    return _union_links(
        build_vault_tables(spark, source, years, folder, [*links.values()]), links
    )


def link_billing(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each bill's immutable subscriber, period, tariff and service links."""
    links = model.BILLING_LINKS
    return _union_links(
        build_vault_tables(
            spark, source, years, folder, [model.HUB_BILLING, *links.values()]
        ),
        links,
    )


def link_issue(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return each ticket's subscriber and service links; a change in a later year closes the old link."""
    links = model.ISSUE_LINKS
    return _union_links(
        build_vault_tables(spark, source, years, folder, [*links.values()]), links
    )


def link_fixed_term(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Return the tariffs and services each subscriber was billed for, valid only for the first year billed."""
    links = model.FIXED_TERM_LINKS
    return _union_links(
        build_vault_tables(spark, source, years, folder, [*links.values()]), links
    )


def link_renewed_term(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Like ``link_fixed_term``, but a pair stays valid while it is billed every year, and reopens after a gap."""
    links = model.RENEWED_TERM_LINKS
    return _union_links(
        build_vault_tables(spark, source, years, folder, [*links.values()]), links
    )


def _build_and_read_table(
    spark: SparkSession,
    source: str,
    years: Years,
    folder: str | None,
    table: VaultTable,
) -> DataFrame:
    return read_vault(build_vault_tables(spark, source, years, folder, [table]), table)


def _build_and_read_versions(
    spark: SparkSession,
    source: str,
    years: Years,
    folder: str | None,
    table: VaultTable,
    *lineage_cols: str,
) -> DataFrame:
    return read_versions(
        build_vault_tables(spark, source, years, folder, [table]), table, *lineage_cols
    )


def _union_code_hubs(warehouse: Warehouse, hubs: Mapping[str, VaultTable]) -> DataFrame:
    """Union hubs with single-column business keys, exposing each key as the string column ``nkey``."""

    def read_code_hub(hub: VaultTable) -> DataFrame:
        (key_col,) = hub.owner.columns
        nkey_expr = (
            f"format_string('%06d', {key_col})" if hub is model.HUB_REG_PER else key_col
        )
        key_exprs = [f"{hub.owner.key} AS hub_key", f"{nkey_expr} AS nkey"]
        return read_vault(warehouse, hub).selectExpr(*key_exprs, *hub.lineage, "eff_dt")

    return union_with_label(
        "hub", {label: read_code_hub(hub) for label, hub in hubs.items()}
    )


def _union_links(warehouse: Warehouse, links: Mapping[str, VaultTable]) -> DataFrame:
    """Union links that share an owner, exposing each partner's business key as the string column ``partner``."""

    def read_link(link: VaultTable) -> DataFrame:
        partner_expr = f"CAST({link.partners[0].columns[0]} AS STRING) AS partner"
        return read_vault(warehouse, link).selectExpr(
            *link.owner.columns, partner_expr, "eff_dt", "exp_dt"
        )

    return union_with_label(
        "link", {label: read_link(link) for label, link in links.items()}
    )
