"""The reports and derived tables in plain SQL; see ``annalake.functions.sql``."""

from __future__ import annotations

from annalake.functions.sql import (
    PERIOD_MONTH,
    VALID_PERIOD,
    scd2_history_sql,
    year_end,
)
from annalake.ods.sql import (
    BILL_KEY_COLUMNS,
    BILL_RANKING,
    BILLING_BATCHES,
    CURRENT_TICKETS,
    EXTRACTS,
    LIVE_BILLS,
    LIVE_PAYMENTS,
    LIVE_TRAFFIC,
    TRAFFIC_BATCHES,
    place,
)
from annalake.vault.sql import (
    HUB_USER,
    LINK_DEVICE_USER,
    LINK_USER_PROFILE,
    SAT_DEVICE,
    SAT_USER_MDM,
    SAT_USER_PROP,
)

_FINAL_BILLS = f"SELECT * FROM ({LIVE_BILLS}) WHERE user_id IS NOT NULL QUALIFY {place(BILL_KEY_COLUMNS, 'run_year')} = 1"
_FINAL_PAYMENTS = f"""
    SELECT * FROM ({LIVE_PAYMENTS}) QUALIFY {place("pay_doc_num", "run_year")} = 1 AND user_id IS NOT NULL"""

BILLING_RESTATED = f"""
    SELECT {PERIOD_MONTH} AS billing_year_month, service, count(*) FILTER (age = 1) AS bills,
           count(*) FILTER (age = 2) AS reissued, coalesce(sum(amount), 0) AS booked,
           coalesce(sum(amount) FILTER (age = 1), 0) AS restated,
           coalesce(sum(amount) FILTER (age > 1), 0) AS overstated
    FROM (SELECT *, {place(BILL_KEY_COLUMNS, "run_year")} AS age FROM ({LIVE_BILLS}))
    WHERE {VALID_PERIOD} GROUP BY ALL"""

BILLING_AS_KNOWN = f"""
    SELECT known_year::INT AS known_year, {PERIOD_MONTH} AS billing_year_month, count(*) AS bills,
           coalesce(sum(amount), 0) AS billed
    FROM (
        SELECT * FROM ({BILLING_BATCHES}) JOIN range(2013, 2019) years(known_year) ON year(load_dttm) <= known_year
        WHERE {VALID_PERIOD} QUALIFY {place(f"{BILL_KEY_COLUMNS}, known_year", BILL_RANKING)} = 1
    )
    GROUP BY ALL"""

_AMOUNT_VERSIONS = scd2_history_sql(
    f"SELECT DISTINCT {BILL_KEY_COLUMNS}, amount, created_at AS eff_dt, load_dttm FROM ({BILLING_BATCHES})",
    keys=BILL_KEY_COLUMNS,
    values="amount",
    order="eff_dt, load_dttm, amount",
)
BILL_AMOUNT_HISTORY = f"SELECT * EXCLUDE (load_dttm) FROM ({_AMOUNT_VERSIONS})"

TARIFF_MOVES = f"""
    WITH months AS (
        SELECT user_id, service, tariff, {PERIOD_MONTH} AS month FROM ({BILLING_BATCHES})
        WHERE {VALID_PERIOD} AND user_id IS NOT NULL AND service IS NOT NULL AND tariff IS NOT NULL
        QUALIFY {place("user_id, service, month", "created_at, tariff")} = 1
    )
    SELECT month // 100 AS billing_year, service, from_tariff, tariff AS to_tariff, count(*) AS moves,
           count(DISTINCT user_id) AS user_cnt
    FROM (SELECT *, lag(tariff) OVER (PARTITION BY user_id, service ORDER BY month) AS from_tariff FROM months)
    WHERE from_tariff != tariff GROUP BY ALL"""

USER_MONTHLY_BALANCE = f"""
    SELECT *, sum(billed - paid) OVER (PARTITION BY user_id ORDER BY month_start) AS balance
    FROM (
        SELECT user_id, date_trunc('month', booked_at)::DATE AS month_start, coalesce(sum(billed), 0) AS billed,
               coalesce(sum(paid), 0) AS paid
        FROM (
            SELECT user_id, created_at AS booked_at, amount AS billed, NULL AS paid FROM ({_FINAL_BILLS})
            UNION ALL SELECT user_id, pay_date, NULL, amount FROM ({_FINAL_PAYMENTS})
        )
        GROUP BY ALL
    )"""

BILL_SETTLEMENT = f"""
    WITH bills AS (
        SELECT *, sum(amount) OVER (PARTITION BY user_id ORDER BY created_at, billing_period, service, tariff) AS owed
        FROM ({_FINAL_BILLS}) WHERE amount > 0
    ),
    payments AS (
        SELECT user_id, pay_date, sum(amount) OVER (PARTITION BY user_id ORDER BY pay_date) AS paid
        FROM ({_FINAL_PAYMENTS}) WHERE amount > 0
    )
    SELECT {BILL_KEY_COLUMNS}, created_at, amount,
           greatest(least(owed - coalesce(max(paid), 0), amount), 0)::DECIMAL(18, 2) AS open_amount,
           min(pay_date) FILTER (paid >= owed) AS settled_at
    FROM bills LEFT JOIN payments USING (user_id) GROUP BY {BILL_KEY_COLUMNS}, created_at, amount, owed"""

UNBILLED_USAGE = f"""
    SELECT *, EXISTS (FROM ({EXTRACTS}) e WHERE e.user_id = u.user_id AND e.run_year = year(month_start)) AS listed
    FROM (
        SELECT user_id, date_trunc('month', timestamp_src)::DATE AS month_start, count(*) AS record_cnt
        FROM ({LIVE_TRAFFIC}) WHERE user_id IS NOT NULL GROUP BY ALL
    ) u
    WHERE NOT EXISTS (
        FROM ({BILLING_BATCHES}) b
        WHERE b.user_id = u.user_id
          AND billing_period IN (strftime(month_start, '%Y-%m'), strftime(month_start, '%Y%m'))
    )"""

PAYMENT_CURRENT_VIEW = f"""
    SELECT pay_doc_num, user_id, pay_doc_type, billing_period, amount, pay_date,
           min(run_year) OVER document AS first_year, count(*) OVER document AS postings
    FROM ({LIVE_PAYMENTS}) WINDOW document AS (PARTITION BY pay_doc_num)
    QUALIFY run_year = max(run_year) OVER document"""

PAYMENT_POSTING_CONFLICTS = """
    SELECT pay_doc_num, count(*) AS row_count, count(DISTINCT [user_id]) AS user_cnt,
           count(DISTINCT [pay_doc_type]) AS type_cnt, count(DISTINCT [billing_period]) AS period_cnt,
           count(DISTINCT [amount]) AS amount_cnt, max(amount)::DECIMAL(38, 2) - min(amount) AS amount_spread,
           count(DISTINCT year(pay_date)) > 1 AS crosses_years
    FROM stg_payment WHERE pay_doc_num IS NOT NULL GROUP BY pay_doc_num
    HAVING greatest(user_cnt, type_cnt, period_cnt, amount_cnt) > 1"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN this.{column} IS DISTINCT FROM prior.{column} THEN '{column}' END"
    for column in ("legal_type", "district", "registered_at", "billing_mode", "is_vip")
)
MASTER_CHANGE_FEED = f"""
    WITH extracts AS (SELECT *, min(run_year) OVER (PARTITION BY user_id) AS first_year FROM ({EXTRACTS}))
    SELECT coalesce(this.user_id, prior.user_id) AS user_id,
           coalesce(this.run_year, prior.run_year + 1) AS snapshot_year,
           CASE WHEN this.user_id IS NULL THEN 'left' WHEN this.run_year = this.first_year THEN 'joined'
                WHEN prior.user_id IS NULL THEN 'returned' ELSE 'changed' END AS event,
           CASE WHEN event = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
    FROM extracts this FULL JOIN extracts prior ON prior.user_id = this.user_id AND prior.run_year + 1 = this.run_year
    WHERE this.hashsum IS DISTINCT FROM prior.hashsum AND snapshot_year <= 2017"""

COHORT_RETENTION = f"""
    WITH extracts AS ({EXTRACTS}),
    followed AS (
        SELECT c.run_year AS cohort_year, c.legal_type, snapshot_year::INT AS snapshot_year,
               e.user_id IS NOT NULL AS listed,
               bool_and(e.user_id IS NOT NULL) OVER (PARTITION BY c.user_id ORDER BY snapshot_year) AS unbroken
        FROM (FROM extracts QUALIFY run_year = min(run_year) OVER (PARTITION BY user_id)) c
        JOIN range(2013, 2018) years(snapshot_year) ON snapshot_year >= c.run_year
        LEFT JOIN extracts e ON e.user_id = c.user_id AND e.run_year = snapshot_year
    )
    SELECT cohort_year, legal_type, snapshot_year, count(*) AS cohort_size, count(*) FILTER (listed) AS listed_users,
           count(*) FILTER (unbroken) AS unbroken_users, listed_users / cohort_size AS retention
    FROM followed GROUP BY cohort_year, legal_type, snapshot_year"""

USER_POINT_IN_TIME = f"""
    WITH month_ends AS (
        SELECT range - INTERVAL 1 SECOND AS as_of_dt
        FROM range(TIMESTAMP '2013-02-01', TIMESTAMP '2018-02-01', INTERVAL 1 MONTH)
    )
    SELECT h.user_id, as_of_dt, m.eff_dt AS mdm_eff_dt, p.eff_dt AS prop_eff_dt, l.eff_dt AS profile_eff_dt
    FROM ({HUB_USER}) h JOIN month_ends ON as_of_dt >= h.eff_dt
    LEFT JOIN ({SAT_USER_MDM}) m ON m.user_id = h.user_id AND as_of_dt BETWEEN m.eff_dt AND m.exp_dt
    LEFT JOIN ({SAT_USER_PROP}) p ON p.user_id = h.user_id AND as_of_dt BETWEEN p.eff_dt AND p.exp_dt
    LEFT JOIN ({LINK_USER_PROFILE}) l ON l.user_id = h.user_id AND as_of_dt BETWEEN l.eff_dt AND l.exp_dt"""

TOP_TRAFFIC_USERS = f"""
    SELECT run_year, district, (row_number() OVER (area ORDER BY total_bytes DESC, user_id))::INT AS place, user_id,
           total_bytes, total_bytes::DOUBLE / nullif(sum(total_bytes) OVER area, 0)::DOUBLE AS volume_share
    FROM (
        SELECT run_year, district, user_id, coalesce(sum(bytes_sent + bytes_received), 0)::BIGINT AS total_bytes
        FROM ({LIVE_TRAFFIC}) JOIN ({EXTRACTS}) USING (user_id, run_year) GROUP BY ALL
    )
    WINDOW area AS (PARTITION BY run_year, district) QUALIFY place <= 10"""

ASOF_ISSUE_CONTACT = f"""
    SELECT issue_nkey, t.user_id, start_time, user_account, user_phone, eff_dt AS contact_since
    FROM ({CURRENT_TICKETS}) t
    LEFT JOIN ({SAT_USER_PROP}) v ON v.user_id = t.user_id AND start_time BETWEEN eff_dt AND exp_dt"""

ASOF_TRAFFIC_ACCOUNT = f"""
    SELECT user_account, date_trunc('month', timestamp_src)::DATE AS month_start, count(*) AS record_cnt,
           coalesce(sum(bytes_sent + bytes_received), 0)::BIGINT AS total_bytes
    FROM ({LIVE_TRAFFIC}) r
    LEFT JOIN ({SAT_USER_PROP}) v ON v.user_id = r.user_id AND timestamp_src BETWEEN eff_dt AND exp_dt
    GROUP BY ALL"""

DEVICE_TIMELINE = f"""
    SELECT a.device_id, user_id, device_ip_addr, greatest(a.eff_dt, h.eff_dt) AS eff_dt,
           least(a.exp_dt, h.exp_dt) AS exp_dt
    FROM ({SAT_DEVICE}) a
    JOIN ({LINK_DEVICE_USER}) h ON h.device_id = a.device_id AND h.eff_dt <= a.exp_dt AND a.eff_dt <= h.exp_dt"""

ADDRESS_VERSIONS_BY_HOLDER = f"""
    SELECT year(a.eff_dt)::INT AS run_year, user_id, count(*) AS versions, count(DISTINCT a.device_id) AS devices,
           count(DISTINCT device_ip_addr) AS addresses
    FROM ({SAT_DEVICE}) a JOIN ({LINK_DEVICE_USER}) h
      ON h.device_id = a.device_id AND {year_end("year(a.eff_dt)")} BETWEEN h.eff_dt AND h.exp_dt
    WHERE user_id IS NOT NULL GROUP BY ALL"""

ADDRESS_CONFLICTS = f"""
    WITH versions AS ({SAT_DEVICE})
    SELECT a.device_ip_addr, a.device_id AS device_a, b.device_id AS device_b, count(*) AS conflicts,
           min(greatest(a.eff_dt, b.eff_dt)) AS first_at, max(least(a.exp_dt, b.exp_dt)) AS last_at
    FROM versions a JOIN versions b ON a.device_ip_addr = b.device_ip_addr AND a.device_id < b.device_id
     AND a.eff_dt <= b.exp_dt AND b.eff_dt <= a.exp_dt
    GROUP BY ALL"""

_ON_TIME_HOLDER_HISTORY = scd2_history_sql(
    f"""SELECT DISTINCT device_id, user_id, timestamp_src AS eff_dt FROM ({TRAFFIC_BATCHES})
        WHERE device_id IS NOT NULL AND load_dttm <= timestamp_src + INTERVAL 48 HOURS""",
    keys="device_id",
    values="user_id",
    order="eff_dt, user_id",
)
DEVICE_HOLDER_LATE_REPAIR = f"""
    SELECT coalesce(o.device_id, n.device_id) AS device_id, coalesce(o.user_id, n.user_id) AS user_id,
           coalesce(o.eff_dt, n.eff_dt) AS eff_dt,
           CASE WHEN o.exp_dt IS NULL THEN 'added' WHEN n.exp_dt IS NULL THEN 'removed' ELSE 'end_moved' END AS outcome,
           o.exp_dt AS old_exp_dt, n.exp_dt AS new_exp_dt
    FROM ({_ON_TIME_HOLDER_HISTORY}) o FULL JOIN ({LINK_DEVICE_USER}) n
      ON n.device_id = o.device_id AND n.eff_dt = o.eff_dt AND n.user_id IS NOT DISTINCT FROM o.user_id
    WHERE o.exp_dt IS DISTINCT FROM n.exp_dt"""

ISSUE_BACKLOG_DAILY = f"""
    SELECT service, backlog_date, count(*) AS open_tickets,
           count(*) FILTER (backlog_date - start_time::DATE > 30) AS older_30_days
    FROM ({CURRENT_TICKETS})
    JOIN (SELECT range::DATE AS backlog_date FROM range(DATE '2013-01-01', DATE '2018-01-01', INTERVAL 1 DAY))
      ON start_time::DATE <= backlog_date AND coalesce(end_time::DATE, DATE '2999-12-31') > backlog_date
    GROUP BY ALL"""

_IDENTITY_LINK_CTES = """
    tokens AS (
        SELECT user_id, 'account' AS kind, account AS token FROM stg_payment WHERE user_id IS NOT NULL
        UNION SELECT user_id, 'phone', phone FROM stg_payment WHERE user_id IS NOT NULL
        UNION SELECT user_id, 'device', device_id FROM stg_traffic WHERE user_id IS NOT NULL
    ),
    ties AS (
        SELECT DISTINCT a.user_id, b.user_id AS neighbour FROM tokens a JOIN tokens b USING (kind, token)
        WHERE token != ''
    )"""

SAME_AS_USER_GROUPS = f"""
    WITH RECURSIVE {_IDENTITY_LINK_CTES},
    reach AS (
        SELECT user_id, user_id AS member FROM tokens
        UNION SELECT neighbour, member FROM reach JOIN ties USING (user_id)
    )
    SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id"""

FORMER_USER_DISTANCE = f"""
    WITH RECURSIVE {_IDENTITY_LINK_CTES},
    listings AS (SELECT user_id, max(run_year) AS last_year FROM ({EXTRACTS}) GROUP BY user_id),
    reach (user_id, hops, former_user_id) USING KEY (user_id) AS (
        SELECT user_id, 0, user_id FROM listings WHERE last_year < 2017
        UNION ALL
        SELECT neighbour, min(hops) + 1, min(former_user_id) FROM reach JOIN ties USING (user_id)
        WHERE neighbour NOT IN (SELECT user_id FROM recurring.reach) GROUP BY neighbour
    )
    SELECT reach.* FROM reach JOIN listings USING (user_id) WHERE last_year = 2017"""
