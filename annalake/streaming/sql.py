"""Plain SQL equivalents of each stream's output once it has caught up; see ``annalake.functions.sql``."""

from __future__ import annotations

from annalake.functions.sql import digest, year_start
from annalake.ods.sql import (
    BILL_KEY_COLUMNS,
    BILLING_BATCHES,
    CURRENT_TICKETS,
    LIVE_TRAFFIC,
    ODS_MDM_USER,
    ODS_PAYMENT,
    PAYMENT_BATCHES,
    TRAFFIC_BATCHES,
)
from annalake.vault.sql import LINK_DEVICE_USER

STREAM_DEVICE_HOLDER = LINK_DEVICE_USER
STREAM_MASTER_MERGE = ODS_MDM_USER

STREAM_PAYMENT_UPSERT = f"""
    SELECT tech_dt, pay_doc_num, * EXCLUDE (tech_dt, pay_doc_num, del_ind),
           count(*) OVER (PARTITION BY tech_dt, pay_doc_num) - 1 AS duplicates
    FROM ({ODS_PAYMENT}) WHERE pay_doc_num IS NOT NULL QUALIFY del_ind = 0"""

STREAM_DEVICE_HUB = f"""
    SELECT {digest("device_id")} AS device_key, device_id, load_dttm, src_name,
           {year_start("min(run_year) OVER (PARTITION BY device_id)")} AS eff_dt
    FROM ({TRAFFIC_BATCHES}) WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY load_dttm, src_name) = 1"""

STREAM_DAILY_USAGE = f"""
    SELECT user_id, timestamp_src::DATE AS usage_date, count(*) AS record_cnt,
           coalesce(sum(bytes_sent + bytes_received), 0)::BIGINT AS total_bytes
    FROM ({LIVE_TRAFFIC}) WHERE user_id IS NOT NULL GROUP BY ALL"""

STREAM_DEVICE_SESSIONS = f"""
    WITH marked AS (
        SELECT *, timestamp_src > lag(timestamp_src) OVER (PARTITION BY device_id ORDER BY timestamp_src)
                                  + INTERVAL 30 MINUTES AS after_silence
        FROM ({LIVE_TRAFFIC}) WHERE device_id IS NOT NULL
    ),
    numbered AS (
        SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY device_id ORDER BY timestamp_src) AS silences
        FROM marked
    )
    SELECT device_id, min(timestamp_src) AS session_start, max(timestamp_src) AS session_end, count(*) AS record_cnt
    FROM numbered GROUP BY device_id, silences"""

STREAM_BILL_PAYMENT_MATCH = f"""
    SELECT b.*, count(DISTINCT pay_doc_num) AS document_cnt, min(pay_date) AS first_paid_at
    FROM (SELECT DISTINCT {BILL_KEY_COLUMNS}, created_at FROM ({BILLING_BATCHES})) b
    LEFT JOIN (SELECT * FROM ({PAYMENT_BATCHES}) WHERE pay_doc_num IS NOT NULL) p
      ON p.user_id = b.user_id AND p.billing_period = b.billing_period
     AND pay_date BETWEEN created_at - INTERVAL 7 DAYS AND created_at + INTERVAL 30 DAYS
    GROUP BY ALL"""

STREAM_TICKET_STATE = f"""
    SELECT issue_nkey, user_id, service, start_time, end_time, end_time IS NULL AS is_open, closings
    FROM ({CURRENT_TICKETS})
    JOIN (SELECT hashsum, count(DISTINCT end_time) AS closings FROM stg_issue GROUP BY hashsum) USING (hashsum)"""
