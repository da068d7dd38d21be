"""Plain SQL equivalents of the warehouse run reports; see ``annalake.functions.sql``."""

from __future__ import annotations

from annalake.functions.sql import OPEN_END
from annalake.mart import sql as mart
from annalake.ods import sql as ods
from annalake.vault import sql as vault

_HUBS = {
    "hub_user": vault.HUB_USER,
    "hub_master_codes": vault.HUB_MASTER_CODES,
    "hub_payment": vault.HUB_PAYMENT,
    "hub_billing": vault.HUB_BILLING,
    "hub_traffic": vault.HUB_TRAFFIC,
    "hub_issue": vault.HUB_ISSUE,
    "hub_device": vault.HUB_DEVICE,
    "hub_event_codes": vault.HUB_EVENT_CODES,
}
_HISTORIES = {
    "sat_user_mdm": vault.SAT_USER_MDM,
    "sat_reg_per": vault.SAT_REG_PER,
    "sat_user_prop": vault.SAT_USER_PROP,
    "sat_device": vault.SAT_DEVICE,
    "sat_payment_prop": vault.SAT_PAYMENT_PROP,
    "sat_billing_prop": vault.SAT_BILLING_PROP,
    "sat_traffic_prop": vault.SAT_TRAFFIC_PROP,
    "sat_issue_prop": vault.SAT_ISSUE_PROP,
    "link_payment": vault.LINK_PAYMENT,
    "link_billing": vault.LINK_BILLING,
    "link_issue": vault.LINK_ISSUE,
    "link_traffic_user": vault.LINK_TRAFFIC_USER,
    "link_device_user": vault.LINK_DEVICE_USER,
    "link_fixed_term": vault.LINK_FIXED_TERM,
    "link_user_profile": vault.LINK_USER_PROFILE,
}
_UNDATED = {
    "ods_payment": ods.ODS_PAYMENT,
    "ods_billing": ods.ODS_BILLING,
    "ods_traffic": ods.ODS_TRAFFIC,
    "ods_issue": ods.ODS_ISSUE,
    "dm_fact_year": mart.DM_FACT_YEAR,
    "dm_code_dimensions": mart.CODE_DIMENSION_MEMBERS,
    "dm_dim_reg_per": mart.REGISTRATION_MONTHS_IN_USE,
}


def _build_counts_sql(
    queries_by_job: dict[str, str], end_expr: str, group_exprs: str = ""
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{job}' AS job, {group_exprs} count(*) AS row_count, count(*) FILTER ({end_expr} = {OPEN_END}) AS open_rows
            FROM ({query}) {"GROUP BY ALL" if group_exprs else ""}"""
        for job, query in queries_by_job.items()
    )


WAREHOUSE_BACKFILL = f"""
    {_build_counts_sql(_HUBS | _UNDATED, "NULL")}
    UNION ALL {_build_counts_sql(_HISTORIES | {"sat_billing_per": vault.SAT_BILLING_PER}, "exp_dt")}
    UNION ALL {_build_counts_sql({"ods_mdm_user": ods.ODS_MDM_USER}, "exp_dttm")}"""

WAREHOUSE_RESTART = mart.DM_FACT_YEAR

# Code dimension members are never deleted, so only the registration month can be unmatched.
MART_ONLY_LOAD = f"""
    SELECT tech_dt, billing_year, count(*) AS row_count,
           count(*) FILTER (reg_year_month IS NOT NULL AND reg_year IS NULL) AS unmatched_rows, {mart.MEASURE_SUMS}
    FROM ({mart.DM_FACT_YEAR}) LEFT JOIN ({mart.REGISTRATION_MONTHS_IN_USE}) USING (reg_year_month) GROUP BY ALL"""

_BY_YEAR = "year(eff_dt)::INT AS run_year,"
_CLOSING_PERIODS = {
    "sat_billing_per_close_missing": vault.SAT_BILLING_PER_CLOSE_MISSING
}
VAULT_ONLY_LOAD = f"""
    {_build_counts_sql(_HUBS, "NULL", _BY_YEAR)} UNION ALL {_build_counts_sql(_HISTORIES | _CLOSING_PERIODS, "exp_dt", _BY_YEAR)}"""
