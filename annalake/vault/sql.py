"""Hubs, satellites and links in plain SQL; see ``annalake.functions.sql``."""

from __future__ import annotations

from annalake.functions.sql import (
    OPEN_END,
    PERIOD_MONTH,
    VALID_PERIOD,
    scd2_history_sql,
    digest,
    consecutive_years_sql,
    year_end,
    year_start,
)
from annalake.ods.sql import (
    BILL_KEY_COLUMNS,
    LIVE_BILLS,
    LIVE_PAYMENTS,
    LIVE_TRAFFIC,
    LIVE_TICKETS,
    PROFILES,
    TRAFFIC_KEY_COLUMNS,
)


def _build_hub_sql(source_sql: str, hub_key: str, business_keys: str) -> str:
    key_cols = business_keys.split(", ")
    key_filter = f"{business_keys} IS NOT NULL" if len(key_cols) == 1 else "true"
    return f"""
        SELECT {digest(*key_cols)} AS {hub_key}, {business_keys}, load_dttm, src_name, {year_start()} AS eff_dt
        FROM ({source_sql}) WHERE {key_filter}
        QUALIFY row_number() OVER (PARTITION BY {business_keys} ORDER BY run_year, load_dttm, src_name) = 1"""


def _build_code_hubs_sql(source_sql: str, **key_exprs: str) -> str:
    sql_by_hub = {
        hub: f"SELECT *, {key_expr} AS nkey FROM ({source_sql})"
        for hub, key_expr in key_exprs.items()
    }
    return " UNION ALL ".join(
        f"SELECT '{hub}' AS hub, * FROM ({_build_hub_sql(sql_by_hub[hub], 'hub_key', 'nkey')})"
        for hub in sql_by_hub
    )


def _build_links_sql(source_sql: str, owner_cols: str, **partner_cols: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{link}' AS link, {owner_cols}, {column}::VARCHAR AS partner, tech_dt AS eff_dt FROM ({source_sql})"
        for link, column in partner_cols.items()
    )


HUB_USER = _build_hub_sql(PROFILES, "user_key", "user_id")
HUB_PAYMENT = _build_hub_sql(LIVE_PAYMENTS, "payment_key", "pay_doc_num")
HUB_BILLING = _build_hub_sql(LIVE_BILLS, "billing_key", BILL_KEY_COLUMNS)
HUB_TRAFFIC = _build_hub_sql(LIVE_TRAFFIC, "traffic_key", TRAFFIC_KEY_COLUMNS)
HUB_ISSUE = _build_hub_sql(LIVE_TICKETS, "issue_key", "issue_nkey")
HUB_DEVICE = _build_hub_sql(LIVE_TRAFFIC, "device_key", "device_id")

HUB_MASTER_CODES = _build_code_hubs_sql(
    PROFILES,
    segment="legal_type",
    distr="district",
    billing_mode="billing_mode",
    reg_per="strftime(registered_at, '%Y%m')",
)

HUB_EVENT_CODES = f"""
    {_build_code_hubs_sql(LIVE_BILLS, tariff="tariff", service="service", billing_per="billing_period")}
    UNION ALL {_build_code_hubs_sql(LIVE_PAYMENTS, payment_doc_type="pay_doc_type")}"""

KEYED_BILLING_VIEW = f"""
    SELECT tech_dt, {BILL_KEY_COLUMNS}, amount, created_at, {digest(*BILL_KEY_COLUMNS.split(", "))} AS billing_key,
           {digest("user_id")} AS user_key, {digest("billing_period")} AS billing_per_key,
           {digest("service")} AS service_key, {digest("tariff")} AS tariff_key,
           {digest("amount", "created_at")} AS billing_prop_hashsum
    FROM ({LIVE_BILLS})"""

SAT_USER_MDM = f"""
    SELECT s.user_id, s.registered_at AS user_reg_dt, s.is_vip AS premial_type, load_dttm, eff_dt, exp_dt
    FROM ({consecutive_years_sql(PROFILES, "user_id, registered_at, is_vip")}) s
    JOIN ({PROFILES}) p ON p.user_id = s.user_id AND p.run_year = s.first_year"""

SAT_REG_PER = f"""
    SELECT reg_year_month, reg_year_month // 100 AS reg_year, eff_dt, exp_dt
    FROM ({consecutive_years_sql(PROFILES, "reg_year_month")}) WHERE reg_year_month IS NOT NULL"""

SAT_USER_PROP = scd2_history_sql(
    f"""SELECT DISTINCT user_id, account AS user_account, phone AS user_phone, pay_date AS eff_dt
        FROM ({LIVE_PAYMENTS}) WHERE user_id IS NOT NULL""",
    keys="user_id",
    values="user_account, user_phone",
    order="eff_dt, user_account, user_phone",
)

SAT_DEVICE = scd2_history_sql(
    f"""SELECT DISTINCT device_id, device_ip_addr, timestamp_src AS eff_dt
        FROM ({LIVE_TRAFFIC}) WHERE device_id IS NOT NULL""",
    keys="device_id",
    values="device_ip_addr",
    order="eff_dt, device_ip_addr",
)

SAT_PAYMENT_PROP = scd2_history_sql(
    f"""SELECT pay_doc_num, amount AS payment_sum_rub, pay_date AS payment_dttm, load_dttm, pay_date AS eff_dt
        FROM ({LIVE_PAYMENTS})""",
    keys="pay_doc_num",
    values="eff_dt",
)

SAT_BILLING_PROP = scd2_history_sql(
    f"""SELECT {BILL_KEY_COLUMNS}, amount AS billing_sum_rub, created_at AS billing_dttm, load_dttm, created_at AS eff_dt
        FROM ({LIVE_BILLS})""",
    keys=BILL_KEY_COLUMNS,
    values="eff_dt",
)

SAT_TRAFFIC_PROP = f"""
    SELECT {TRAFFIC_KEY_COLUMNS}, bytes_received AS traffic_in_b, bytes_sent AS traffic_out_b, load_dttm,
           timestamp_src AS eff_dt, {OPEN_END} AS exp_dt
    FROM ({LIVE_TRAFFIC})"""

SAT_ISSUE_PROP = scd2_history_sql(
    f"""SELECT issue_nkey, start_time AS issue_start_dttm, end_time AS issue_end_dttm, title AS issue_title,
               description AS issue_note, tech_dt AS eff_dt
        FROM ({LIVE_TICKETS})""",
    keys="issue_nkey",
    values="issue_start_dttm, issue_end_dttm, issue_title, issue_note",
)

_PERIOD = "billing_period, billing_year, billing_year_month"
_BILLED_PERIODS = f"""
    SELECT billing_period, {PERIOD_MONTH} // 100 AS billing_year, {PERIOD_MONTH} AS billing_year_month, run_year
    FROM ({LIVE_BILLS}) WHERE {VALID_PERIOD}"""

SAT_BILLING_PER = f"""
    SELECT {_PERIOD}, {year_start("min(run_year)")} AS eff_dt, {OPEN_END} AS exp_dt
    FROM ({_BILLED_PERIODS}) GROUP BY {_PERIOD}"""

SAT_BILLING_PER_CLOSE_MISSING = f"SELECT {_PERIOD}, eff_dt, exp_dt FROM ({consecutive_years_sql(_BILLED_PERIODS, _PERIOD)})"

LINK_PAYMENT = scd2_history_sql(
    _build_links_sql(
        LIVE_PAYMENTS,
        "pay_doc_num",
        user="user_id",
        doc_type="pay_doc_type",
        billing_per="billing_period",
    ),
    keys="link, pay_doc_num",
    values="partner",
)

LINK_ISSUE = scd2_history_sql(
    _build_links_sql(LIVE_TICKETS, "issue_nkey", user="user_id", service="service"),
    keys="link, issue_nkey",
    values="partner",
)

_BILL_PARTS = _build_links_sql(
    LIVE_BILLS,
    BILL_KEY_COLUMNS,
    user="user_id",
    billing_per="billing_period",
    tariff="tariff",
    service="service",
)
LINK_BILLING = f"""
    SELECT link, {BILL_KEY_COLUMNS}, partner, min(eff_dt) AS eff_dt, {OPEN_END} AS exp_dt
    FROM ({_BILL_PARTS})
    GROUP BY link, {BILL_KEY_COLUMNS}, partner"""

_BILLED_PARTNERS = _build_links_sql(
    LIVE_BILLS, "user_id", tariff="tariff", service="service"
)
LINK_FIXED_TERM = f"""
    SELECT link, user_id, partner, min(eff_dt) AS eff_dt, {year_end("year(min(eff_dt))")} AS exp_dt
    FROM ({_BILLED_PARTNERS})
    GROUP BY link, user_id, partner"""

_BILLED_PAIRS = f"SELECT *, year(eff_dt) AS run_year FROM ({_BILLED_PARTNERS})"
LINK_RENEWED_TERM = f"SELECT * EXCLUDE (first_year) FROM ({consecutive_years_sql(_BILLED_PAIRS, 'link, user_id, partner')})"

LINK_TRAFFIC_USER = f"""
    SELECT {digest(*TRAFFIC_KEY_COLUMNS.split(", "))} AS traffic_key, {digest("user_id")} AS user_key, {TRAFFIC_KEY_COLUMNS}, load_dttm,
           tech_dt AS eff_dt, {OPEN_END} AS exp_dt
    FROM ({LIVE_TRAFFIC})"""

LINK_DEVICE_USER = scd2_history_sql(
    f"SELECT device_id, user_id, timestamp_src AS eff_dt FROM ({LIVE_TRAFFIC}) WHERE device_id IS NOT NULL",
    keys="device_id",
    values="user_id",
    order="eff_dt, user_id",
)

LINK_USER_PROFILE = f"""
    SELECT * EXCLUDE (hashsum, first_year)
    FROM ({consecutive_years_sql(PROFILES, "user_id, legal_type, district, billing_mode, reg_year_month, hashsum")})"""
