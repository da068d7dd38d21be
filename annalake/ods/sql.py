"""The ODS in plain SQL; see ``annalake.functions.sql``."""

from __future__ import annotations

from annalake.functions.sql import OPEN_END, RUN_YEARS, year_end, year_start

BILL_KEY_COLUMNS = "user_id, billing_period, service, tariff"
TRAFFIC_KEY_COLUMNS = "user_id, timestamp_src, device_id"

PAYMENT_RANKING = "pay_date, load_dttm, user_id, pay_doc_type, account, phone, billing_period, amount, src_name"
BILL_RANKING = "created_at, load_dttm, amount, src_name"
TRAFFIC_RANKING = "bytes_sent + bytes_received, load_dttm, device_ip_addr, bytes_sent, bytes_received, src_name"
TICKET_COLUMNS = "user_id, start_time, title, description, service, src_name"


def build_batches_sql(table: str, event_time: str) -> str:
    return f"""
        SELECT *, year({event_time})::INT AS run_year FROM {table}
        WHERE year({event_time}) BETWEEN 2013 AND 2017 AND {event_time} <= {year_end(f"year({event_time})")}"""


def place(keys: str, sort_keys: str, nulls: str = "FIRST") -> str:
    order_by = ", ".join(
        f"{sort_key} DESC NULLS {nulls}" for sort_key in sort_keys.split(", ")
    )
    return f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"


def _flag_duplicates_sql(query: str, keys: str, sort_keys: str) -> str:
    is_duplicate = f"{place(f'{keys}, run_year', sort_keys)} > 1"
    return f"SELECT *, {year_start()} AS tech_dt, ({is_duplicate})::INT AS del_ind FROM ({query})"


PAYMENT_BATCHES = build_batches_sql("stg_payment", "pay_date")
BILLING_BATCHES = build_batches_sql("stg_billing", "created_at")
TRAFFIC_BATCHES = build_batches_sql("stg_traffic", "timestamp_src")
ISSUE_BATCHES = build_batches_sql("stg_issue", "greatest(start_time, end_time)")

_FLAGGED_PAYMENTS = _flag_duplicates_sql(
    PAYMENT_BATCHES, "pay_doc_num", PAYMENT_RANKING
)
_FLAGGED_BILLS = _flag_duplicates_sql(BILLING_BATCHES, BILL_KEY_COLUMNS, BILL_RANKING)
_FLAGGED_TRAFFIC = _flag_duplicates_sql(
    TRAFFIC_BATCHES, TRAFFIC_KEY_COLUMNS, TRAFFIC_RANKING
)
_FLAGGED_TICKETS = _flag_duplicates_sql(
    ISSUE_BATCHES, "hashsum", f"end_time, load_dttm, {TICKET_COLUMNS}"
)

LIVE_PAYMENTS = (
    f"SELECT * FROM ({_FLAGGED_PAYMENTS}) WHERE del_ind = 0 AND pay_doc_num IS NOT NULL"
)
LIVE_BILLS = f"SELECT * FROM ({_FLAGGED_BILLS}) WHERE del_ind = 0"
LIVE_TRAFFIC = f"SELECT * FROM ({_FLAGGED_TRAFFIC}) WHERE del_ind = 0"
LIVE_TICKETS = (
    f"SELECT *, hashsum AS issue_nkey FROM ({_FLAGGED_TICKETS}) WHERE del_ind = 0"
)

CURRENT_TICKETS = f"""
    SELECT *, hashsum AS issue_nkey FROM stg_issue
    QUALIFY {place("hashsum", f"load_dttm, end_time, {TICKET_COLUMNS}", nulls="LAST")} = 1"""

EXTRACTS = """
    SELECT DISTINCT * EXCLUDE (snapshot_year), snapshot_year AS run_year FROM mdm_user
    WHERE snapshot_year BETWEEN 2013 AND 2017"""

# For each subscriber and extract year, the first row of the current span of consecutive years with the same hashsum.
PROFILES = f"""
    WITH extracts AS ({EXTRACTS}),
    beginnings AS (
        SELECT * FROM extracts e WHERE NOT EXISTS (
            FROM extracts p WHERE p.user_id = e.user_id AND p.run_year = e.run_year - 1 AND p.hashsum = e.hashsum)
    )
    SELECT b.* EXCLUDE (run_year), e.run_year, b.run_year AS since,
           (year(b.registered_at) * 100 + month(b.registered_at))::INT AS reg_year_month
    FROM extracts e JOIN beginnings b ON b.user_id = e.user_id AND b.run_year <= e.run_year
    QUALIFY b.run_year = max(b.run_year) OVER (PARTITION BY e.user_id, e.run_year)"""

ODS_PAYMENT = f"SELECT * EXCLUDE (run_year) FROM ({_FLAGGED_PAYMENTS})"
ODS_BILLING = f"SELECT * EXCLUDE (run_year) FROM ({_FLAGGED_BILLS})"
ODS_TRAFFIC = f"SELECT * EXCLUDE (run_year) FROM ({_FLAGGED_TRAFFIC})"

ODS_ISSUE = f"""
    SELECT * EXCLUDE (run_year, del_ind),
           CASE WHEN run_year = max(run_year) OVER (PARTITION BY hashsum) THEN del_ind ELSE 0 END AS del_ind
    FROM ({_FLAGGED_TICKETS})"""

ODS_ISSUE_SUPERSEDED = f"""
    SELECT * EXCLUDE (run_year, del_ind),
           CASE WHEN run_year = max(run_year) OVER (PARTITION BY hashsum) THEN del_ind ELSE 1 END AS del_ind
    FROM ({_FLAGGED_TICKETS})"""

ODS_MDM_USER = f"""
    WITH profiles AS ({PROFILES}),
    versions AS (
        SELECT *, {year_start()} AS eff_dttm, 0 AS del_ind FROM profiles WHERE since = run_year
        UNION ALL
        SELECT *, {year_start("run_year + 1")}, 1 FROM profiles p
        WHERE run_year + 1 IN ({RUN_YEARS})
          AND NOT EXISTS (FROM profiles n WHERE n.user_id = p.user_id AND n.run_year = p.run_year + 1)
    )
    SELECT * EXCLUDE (run_year, since, reg_year_month, del_ind),
           coalesce(lead(eff_dttm) OVER (PARTITION BY user_id ORDER BY eff_dttm) - INTERVAL 1 SECOND, {OPEN_END})
               AS exp_dttm,
           del_ind
    FROM versions"""

ODS_LATE_RELOAD = f"""
    WITH timely AS (
        SELECT * FROM ({BILLING_BATCHES}) WHERE year(load_dttm) <= run_year
        QUALIFY {place(f"{BILL_KEY_COLUMNS}, run_year", BILL_RANKING)} = 1
    )
    SELECT n.run_year, n.user_id, n.billing_period, n.service, n.tariff,
           CASE WHEN o.run_year IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
           o.amount AS old_amount, o.created_at AS old_created_at,
           n.amount AS new_amount, n.created_at AS new_created_at
    FROM ({LIVE_BILLS}) n LEFT JOIN timely o
      ON o.run_year = n.run_year AND o.user_id IS NOT DISTINCT FROM n.user_id
     AND o.billing_period IS NOT DISTINCT FROM n.billing_period AND o.service IS NOT DISTINCT FROM n.service
     AND o.tariff IS NOT DISTINCT FROM n.tariff
    WHERE o.amount IS DISTINCT FROM n.amount OR o.created_at IS DISTINCT FROM n.created_at"""
