"""Plain SQL implementations of the audits; see ``annalake.functions.sql``."""

from __future__ import annotations

from annalake.functions.sql import OPEN_END, VALID_PERIOD, year_end
from annalake.legacy.sql import LINK_PAYMENT_USER_LITERAL, SAT_USER_MDM_LITERAL
from annalake.mart.sql import DM_FACT_YEAR
from annalake.ods.sql import (
    BILL_KEY_COLUMNS,
    BILLING_BATCHES,
    EXTRACTS,
    LIVE_BILLS,
    LIVE_PAYMENTS,
    TRAFFIC_KEY_COLUMNS,
    build_batches_sql,
)
from annalake.vault.sql import LINK_DEVICE_USER, SAT_DEVICE, SAT_USER_MDM, SAT_USER_PROP

_EVENT_TIME_EXPRS = {
    "payment": "pay_date",
    "billing": "created_at",
    "traffic": "timestamp_src",
    "issue": "greatest(start_time, end_time)",
}
_BUSINESS_KEYS = {
    "payment": "pay_doc_num",
    "billing": BILL_KEY_COLUMNS,
    "traffic": TRAFFIC_KEY_COLUMNS,
    "issue": "hashsum",
}

AUDIT_BATCH_RECONCILIATION = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, event_year, fate, count(*) AS row_count,
           count(DISTINCT record) FILTER (fate = 'loaded') AS live_rows,
           count(*) FILTER (fate = 'loaded') - live_rows AS duplicate_rows
    FROM (
        SELECT struct_pack({_BUSINESS_KEYS[feed]}) AS record, year({event_time})::INT AS event_year,
               CASE WHEN {event_time} IS NULL THEN 'no_time'
                    WHEN event_year NOT BETWEEN 2013 AND 2017 THEN 'out_of_range'
                    WHEN {event_time} > {year_end("event_year")} THEN 'between_batches' ELSE 'loaded' END AS fate
        FROM stg_{feed}
    )
    GROUP BY event_year, fate""" for feed, event_time in _EVENT_TIME_EXPRS.items())

_RULES = [
    *((feed, "no_user", "user_id IS NULL") for feed in _EVENT_TIME_EXPRS),
    *(
        (feed, "no_time", f"{event_time} IS NULL")
        for feed, event_time in (_EVENT_TIME_EXPRS | {"issue": "start_time"}).items()
    ),
    *((feed, "no_amount", "amount IS NULL") for feed in ("payment", "billing")),
    *(
        (feed, "bad_period", f"billing_period IS NULL OR NOT {VALID_PERIOD}")
        for feed in ("payment", "billing")
    ),
    ("payment", "no_document", "pay_doc_num IS NULL"),
    ("traffic", "no_device", "device_id IS NULL"),
    (
        "traffic",
        "bad_bytes",
        "coalesce(bytes_sent, -1) < 0 OR coalesce(bytes_received, -1) < 0",
    ),
    ("issue", "ends_before_start", "end_time < start_time"),
]

AUDIT_SOURCE_VALIDATION = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{rule}' AS rule_name, count(*) AS checked_rows, count(*) FILTER ({predicate}) AS bad_rows
        FROM stg_{feed}"""
    for feed, rule, predicate in _RULES
)

_FOREIGN_KEYS = [
    *((feed, "user", "user_id", EXTRACTS) for feed in _EVENT_TIME_EXPRS),
    ("payment", "period", "billing_period", BILLING_BATCHES),
    ("issue", "service", "service", BILLING_BATCHES),
]

AUDIT_ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT run_year, '{feed}' AS feed, '{key_type}' AS kind, {column}::VARCHAR AS nkey, count(*) AS row_count
    FROM ({build_batches_sql(f"stg_{feed}", _EVENT_TIME_EXPRS[feed])}) named
    WHERE {column} IS NOT NULL
      AND NOT EXISTS (FROM ({parent_sql}) held WHERE held.{column} = named.{column} AND held.run_year <= named.run_year)
    GROUP BY run_year, {column}"""
    for feed, key_type, column, parent_sql in _FOREIGN_KEYS
)

_HISTORIES = [
    ("sat_device", "device_id", SAT_DEVICE),
    ("link_device_user", "device_id", LINK_DEVICE_USER),
    ("sat_user_prop", "user_id", SAT_USER_PROP),
    ("sat_user_mdm", "user_id", SAT_USER_MDM),
    ("sat_user_mdm_literal", "user_id", SAT_USER_MDM_LITERAL),
    ("link_payment_user_literal", "pay_doc_num", LINK_PAYMENT_USER_LITERAL),
]

AUDIT_HISTORY_INTEGRITY = " UNION ALL ".join(f"""
    SELECT '{job}' AS job, count(*) AS versions, count(DISTINCT {key}) AS key_cnt,
           count(DISTINCT {key}) FILTER (open_versions > 1) AS many_open,
           count(DISTINCT {key}) FILTER (open_versions = 0) AS none_open,
           count(*) FILTER (eff_dt <= reach) AS overlap_cnt,
           count(*) FILTER (eff_dt > reach + INTERVAL 1 SECOND) AS gap_cnt
    FROM (
        SELECT *, count(*) FILTER (exp_dt = {OPEN_END}) OVER (PARTITION BY {key}) AS open_versions,
               max(exp_dt) OVER (
                   PARTITION BY {key} ORDER BY eff_dt, exp_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
        FROM ({history_sql})
    )""" for job, key, history_sql in _HISTORIES)

AUDIT_FACT_LEAKAGE = f"""
    WITH live AS (
        SELECT 'billing' AS feed, run_year, user_id, billing_period, amount FROM ({LIVE_BILLS})
        UNION ALL
        SELECT 'payment', run_year, user_id, billing_period, amount FROM ({LIVE_PAYMENTS})
    ),
    periods AS (SELECT billing_period, min(run_year) AS billed_since FROM ({BILLING_BATCHES}) GROUP BY ALL)
    SELECT run_year, feed,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN billing_period IS NULL OR NOT {VALID_PERIOD} THEN 'bad_period'
                WHEN coalesce(billed_since > run_year, true) THEN 'unknown_period'
                WHEN hashsum IS NULL THEN 'unlisted_user' ELSE 'counted' END AS fate,
           count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount
    FROM live LEFT JOIN periods USING (billing_period) LEFT JOIN ({EXTRACTS}) USING (user_id, run_year)
    GROUP BY ALL"""

AUDIT_PERIOD_REPAIRS = f"""
    WITH live AS (
        SELECT 'billing' AS feed, billing_period, amount FROM ({LIVE_BILLS})
        UNION ALL SELECT 'payment', billing_period, amount FROM ({LIVE_PAYMENTS})
    ),
    guessed AS (
        SELECT *, trim(billing_period, ' ') AS text,
               CASE WHEN text SIMILAR TO '[0-9]{{2}}[.][0-9]{{4}}' THEN text[4:] || text[:2]
                    WHEN text SIMILAR TO '[0-9]{{4}}[-/]?[0-9]{{2}}(-[0-9]{{2}})?' THEN translate(text, '-/', '')[:6]
               END::INT AS guess
        FROM live WHERE billing_period IS NULL OR NOT {VALID_PERIOD}
    )
    SELECT feed, billing_period, CASE WHEN guess % 100 BETWEEN 1 AND 12 THEN guess END AS intended_month,
           count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount
    FROM guessed GROUP BY ALL"""

_CODES = [
    ("segment", "legal_type", "mdm_user"),
    ("distr", "district", "mdm_user"),
    ("billing_mode", "billing_mode", "mdm_user"),
    ("tariff", "tariff", "stg_billing"),
    ("service", "service", "stg_billing"),
    ("payment_doc_type", "pay_doc_type", "stg_payment"),
]
_SPELLINGS = " UNION ALL ".join(
    f"SELECT '{hub}' AS hub, {column} AS nkey, count(*) AS row_count FROM {table} WHERE nkey IS NOT NULL GROUP BY nkey"
    for hub, column, table in _CODES
)

AUDIT_CODE_SPELLINGS = f"""
    SELECT *,
           first(nkey) OVER (PARTITION BY hub, lower(trim(nkey, ' ')) ORDER BY row_count DESC, nkey DESC) AS usual_nkey
    FROM ({_SPELLINGS}) QUALIFY nkey != usual_nkey"""

_ATTRIBUTES = "struct_pack({0}.legal_type, {0}.district, {0}.registered_at, {0}.billing_mode, {0}.is_vip)"

AUDIT_MASTER_HASHES = f"""
    SELECT this.run_year AS snapshot_year,
           CASE WHEN {_ATTRIBUTES.format("this")} IS DISTINCT FROM {_ATTRIBUTES.format("prior")}
                THEN CASE WHEN this.hashsum != prior.hashsum THEN 'changed' ELSE 'missed_change' END
                ELSE CASE WHEN this.hashsum != prior.hashsum THEN 'empty_change' ELSE 'unchanged' END END AS finding,
           count(*) AS user_cnt
    FROM ({EXTRACTS}) this
    JOIN ({EXTRACTS}) prior ON prior.user_id = this.user_id AND prior.run_year + 1 = this.run_year
    GROUP BY ALL"""

_ON_TIME_FEED_CTES = ", ".join(
    f"stg_{feed} AS (SELECT * FROM main.stg_{feed} WHERE load_dttm < make_timestamp(year({event_time}) + 1, 1, 8, 0, 0, 0))"
    for feed, event_time in _EVENT_TIME_EXPRS.items()
)
_MEASURE_VALUES = " UNION ALL ".join(
    f"SELECT is_punctual, tech_dt, billing_year, '{measure}' AS measure, {measure}::DECIMAL(38, 12) AS value FROM facts"
    for measure in (
        "billing_sum_rub_th",
        "payment_sum_rub_th",
        "issue_cnt",
        "traffic_amount_gb",
    )
)

# Cast through VARCHAR because a direct cast may not round a high-precision decimal to the nearest double.
AUDIT_LATE_ARRIVALS = f"""
    WITH facts AS MATERIALIZED (
        SELECT true AS is_punctual, * FROM (WITH {_ON_TIME_FEED_CTES} SELECT * FROM ({DM_FACT_YEAR}))
        UNION ALL SELECT false, * FROM ({DM_FACT_YEAR})
    )
    SELECT tech_dt, billing_year, measure,
           sum(if(is_punctual, value, 0)) AS punctual_total, sum(if(is_punctual, 0, value)) AS final_total,
           punctual_total::VARCHAR::DOUBLE / nullif(final_total, 0)::VARCHAR::DOUBLE AS punctual_share
    FROM ({_MEASURE_VALUES}) GROUP BY tech_dt, billing_year, measure"""
