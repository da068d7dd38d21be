"""Reference SQL for the legacy tables, with one merge step per year; see ``annalake.functions.sql``."""

from __future__ import annotations

from collections.abc import Callable

from annalake.functions.sql import (
    OPEN_END,
    PERIOD_MONTH,
    VALID_PERIOD,
    scd2_history_sql,
    year_end,
    year_start,
)
from annalake.ods.sql import (
    BILLING_BATCHES,
    EXTRACTS,
    PAYMENT_BATCHES,
    PROFILES,
    TRAFFIC_BATCHES,
)


def _fold_yearly_batches(
    source_sql: str, columns: str, merge_batch: Callable[[str, str, str], str]
) -> str:
    """Chain one ``merge_batch(stored, batch, year)`` CTE per year, starting from an empty table with ``columns``."""
    yearly_ctes = [
        f"""after_{year} AS MATERIALIZED (
            {merge_batch(f"after_{year - 1}", f"(FROM incoming WHERE run_year = {year})", str(year))})"""
        for year in range(2013, 2018)
    ]
    initial_ctes = f"incoming AS MATERIALIZED ({source_sql}), after_2012 AS (SELECT {columns} FROM incoming LIMIT 0)"
    return f"WITH {initial_ctes}, {', '.join(yearly_ctes)} SELECT * FROM after_2017"


def _merge_master_batch(stored: str, batch: str, year: str) -> str:
    return f"""
        SELECT s.* REPLACE (
            CASE WHEN s.exp_dttm = {OPEN_END}
                  AND CASE WHEN b.user_id IS NULL THEN del_ind = 0 ELSE del_ind = 1 OR b.hashsum != s.hashsum END
                 THEN {year_end(f"{year} - 1")} ELSE s.exp_dttm END AS exp_dttm)
        FROM {stored} s LEFT JOIN {batch} b ON b.user_id = s.user_id
        UNION ALL
        SELECT s.* REPLACE ({year_start(year)} AS eff_dttm, 1 AS del_ind)
        FROM {stored} s ANTI JOIN {batch} b USING (user_id) WHERE exp_dttm = {OPEN_END}
        UNION ALL
        SELECT b.* EXCLUDE (run_year), {year_start(year)}, {OPEN_END}, 0
        FROM {batch} b ANTI JOIN (FROM {stored} WHERE exp_dttm = {OPEN_END} AND del_ind = 0) USING (user_id, hashsum)"""


def _merge_subscriber_batch(stored: str, batch: str, year: str) -> str:
    return f"""
        WITH updated AS (
            SELECT s.* REPLACE (
                CASE WHEN b.user_id IS NULL THEN {year_end(f"{year} - 1")}
                     WHEN registered_at IS DISTINCT FROM user_reg_dt OR is_vip IS DISTINCT FROM premial_type
                     THEN {year_end("since - 1")} ELSE exp_dt END AS exp_dt)
            FROM {stored} s LEFT JOIN {batch} b ON b.user_id = s.user_id
        )
        FROM updated
        UNION ALL
        SELECT user_id, registered_at, is_vip, {year_start("since")}, {OPEN_END}
        FROM {batch} ANTI JOIN (FROM updated WHERE exp_dt = {OPEN_END}) USING (user_id)"""


def _merge_payment_link_batch(stored: str, batch: str, year: str) -> str:
    return f"""
        SELECT s.* REPLACE (
            CASE WHEN EXISTS (FROM {batch} b WHERE b.pay_doc_num = s.pay_doc_num AND b.user_id != s.user_id)
                 THEN {year_end(f"{year} - 1")} ELSE exp_dt END AS exp_dt)
        FROM {stored} s
        UNION ALL
        SELECT pay_doc_num, user_id, {year_start(year)}, {OPEN_END}
        FROM {batch} ANTI JOIN {stored} USING (pay_doc_num, user_id)"""


def _merge_period_batch(stored: str, batch: str, year: str) -> str:
    return f"""
        WITH updated AS (
            SELECT * REPLACE (
                CASE WHEN billing_period IN (SELECT billing_period FROM {batch}) THEN exp_dt
                     ELSE {year_end(f"{year} - 1")} END AS exp_dt)
            FROM {stored}
        )
        FROM updated
        UNION ALL
        SELECT * EXCLUDE (run_year), {year_start(year)}, {OPEN_END}
        FROM {batch} ANTI JOIN (FROM updated WHERE exp_dt = {OPEN_END}) USING (billing_period)"""


SAT_BILLING_PER_CLOSE_MISSING_LITERAL = _fold_yearly_batches(
    f"""SELECT DISTINCT billing_period, {PERIOD_MONTH} // 100 AS billing_year, {PERIOD_MONTH} AS billing_year_month,
               load_dttm, run_year
        FROM ({BILLING_BATCHES}) WHERE {VALID_PERIOD}""",
    f"* EXCLUDE (run_year), {OPEN_END} AS eff_dt, {OPEN_END} AS exp_dt",
    _merge_period_batch,
)

ODS_MDM_USER_LITERAL = _fold_yearly_batches(
    EXTRACTS,
    f"* EXCLUDE (run_year), {OPEN_END} AS eff_dttm, {OPEN_END} AS exp_dttm, 0 AS del_ind",
    _merge_master_batch,
)

SAT_USER_MDM_LITERAL = _fold_yearly_batches(
    PROFILES,
    f"user_id, registered_at AS user_reg_dt, is_vip AS premial_type, {OPEN_END} AS eff_dt, {OPEN_END} AS exp_dt",
    _merge_subscriber_batch,
)

LINK_PAYMENT_USER_LITERAL = _fold_yearly_batches(
    f"SELECT * FROM ({PAYMENT_BATCHES}) WHERE pay_doc_num IS NOT NULL AND user_id IS NOT NULL",
    f"pay_doc_num, user_id, {OPEN_END} AS eff_dt, {OPEN_END} AS exp_dt",
    _merge_payment_link_batch,
)

_FIRST_DEVICE_BATCH = f"""
    SELECT * FROM ({TRAFFIC_BATCHES}) WHERE device_id IS NOT NULL
    QUALIFY run_year = min(run_year) OVER (PARTITION BY device_id)"""

HUB_DEVICE_LITERAL = f"""
    SELECT DISTINCT device_id, load_dttm, src_name, {year_start()} AS eff_dt FROM ({_FIRST_DEVICE_BATCH})"""

SAT_DEVICE_LITERAL = scd2_history_sql(
    f"SELECT DISTINCT device_id, device_ip_addr, timestamp_src AS eff_dt FROM ({_FIRST_DEVICE_BATCH})",
    keys="device_id",
    values="device_ip_addr",
    order="eff_dt, device_ip_addr",
    open_end="TIMESTAMP '2999-12-30 23:59:59'",
)
