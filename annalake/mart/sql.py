"""The measures, fact table and reports in plain SQL; see ``annalake.functions.sql``."""

from __future__ import annotations

from annalake.functions.sql import (
    PERIOD_MONTH,
    VALID_PERIOD,
    digest,
    year_end,
    year_start,
)
from annalake.ods.sql import (
    LIVE_BILLS,
    LIVE_PAYMENTS,
    LIVE_TRAFFIC,
    LIVE_TICKETS,
    PROFILES,
)
from annalake.vault.sql import HUB_MASTER_CODES, SAT_BILLING_PER

MEASURE_SUMS = """sum(billing_sum_rub_th) AS billing_sum_rub_th, sum(payment_sum_rub_th) AS payment_sum_rub_th,
          sum(issue_cnt)::BIGINT AS issue_cnt, sum(traffic_amount_gb) AS traffic_amount_gb"""


def bytes_to_gib(bytes_expr: str) -> str:
    """Build SQL that converts bytes to GiB with integer arithmetic, avoiding floating-point division."""
    scaled_gib = f"sign({bytes_expr}) * ((abs({bytes_expr})::HUGEINT * 1000000000000 + 536870912) // 1073741824)"
    return f"(({scaled_gib})::DECIMAL(25, 0) * 0.000000000001)::DECIMAL(38, 12)"


MEASURE_BILLING = f"""
    SELECT run_year, user_id, {PERIOD_MONTH} // 100 AS billing_year, sum(amount) * 0.001 AS billing_sum_rub_th
    FROM ({LIVE_BILLS}) WHERE user_id IS NOT NULL AND {VALID_PERIOD} GROUP BY ALL"""

MEASURE_PAYMENT = f"""
    SELECT run_year, user_id, billing_year, sum(amount) * 0.001 AS payment_sum_rub_th
    FROM ({LIVE_PAYMENTS}) JOIN ({SAT_BILLING_PER}) USING (billing_period)
    WHERE user_id IS NOT NULL AND eff_dt <= tech_dt GROUP BY ALL"""

MEASURE_ISSUE = f"""
    SELECT run_year, user_id, count(*) AS issue_cnt FROM ({LIVE_TICKETS})
    WHERE user_id IS NOT NULL AND start_time BETWEEN tech_dt AND {year_end()} GROUP BY ALL"""

MEASURE_TRAFFIC = f"""
    SELECT run_year, user_id, {bytes_to_gib("sum(bytes_sent + bytes_received)")} AS traffic_amount_gb
    FROM ({LIVE_TRAFFIC}) WHERE user_id IS NOT NULL GROUP BY ALL"""

BILLING_CALENDAR = f"SELECT billing_year, year(min(eff_dt))::INT AS known_since FROM ({SAT_BILLING_PER}) GROUP BY ALL"

USER_YEAR_MEASURES = f"""
    WITH calendar AS (SELECT billing_year FROM ({SAT_BILLING_PER}) WHERE year(eff_dt) <= billing_year)
    SELECT {year_start()} AS tech_dt, user_id, billing_year,
           coalesce(billing_sum_rub_th, 0) AS billing_sum_rub_th, coalesce(payment_sum_rub_th, 0) AS payment_sum_rub_th,
           coalesce(issue_cnt, 0) AS issue_cnt, coalesce(traffic_amount_gb, 0) AS traffic_amount_gb
    FROM ({MEASURE_BILLING})
    NATURAL FULL JOIN ({MEASURE_PAYMENT})
    NATURAL FULL JOIN (SELECT *, run_year AS billing_year FROM ({MEASURE_ISSUE}) WHERE run_year IN (FROM calendar))
    NATURAL FULL JOIN (SELECT *, run_year AS billing_year FROM ({MEASURE_TRAFFIC}) WHERE run_year IN (FROM calendar))
    JOIN ({PROFILES}) USING (user_id, run_year)"""

DM_FACT_YEAR = f"""
    SELECT tech_dt, billing_year, legal_type, district, billing_mode, reg_year_month, is_vip, {MEASURE_SUMS}
    FROM ({USER_YEAR_MEASURES}) m JOIN ({PROFILES}) p ON p.user_id = m.user_id AND p.run_year = year(tech_dt)
    GROUP BY ALL"""

# The code and registration month dimensions, without their load timestamps.
CODE_DIMENSION_MEMBERS = f"""
    SELECT hub AS dimension, hub_key AS dim_key, nkey AS dim_name FROM ({HUB_MASTER_CODES}) WHERE hub != 'reg_per'"""

REGISTRATION_MONTHS_IN_USE = f"""
    SELECT DISTINCT {digest("reg_year_month")} AS reg_per_key, reg_year_month // 100 AS reg_year, reg_year_month
    FROM ({PROFILES}) WHERE run_year = 2017 AND reg_year_month IS NOT NULL"""

MART_YEARLY_REPORT = f"""
    WITH totals AS (
        SELECT billing_year, legal_type AS segment_name, reg_year, {MEASURE_SUMS}
        FROM ({DM_FACT_YEAR}) LEFT JOIN ({REGISTRATION_MONTHS_IN_USE}) USING (reg_year_month) GROUP BY ALL
    )
    SELECT t.*, t.payment_sum_rub_th::DOUBLE / nullif(t.billing_sum_rub_th, 0)::DOUBLE AS collection_rate,
           t.billing_sum_rub_th::DOUBLE / nullif(p.billing_sum_rub_th, 0)::DOUBLE AS billing_index
    FROM totals t LEFT JOIN totals p ON p.billing_year = t.billing_year - 1
     AND p.segment_name IS NOT DISTINCT FROM t.segment_name AND p.reg_year IS NOT DISTINCT FROM t.reg_year"""

MART_SUBTOTALS = f"""
    SELECT grouping(legal_type, district, billing_mode, is_vip)::INT AS rolled_up,
           billing_year, legal_type, district, billing_mode, is_vip, {MEASURE_SUMS}
    FROM ({DM_FACT_YEAR}) GROUP BY billing_year, CUBE (legal_type, district, billing_mode, is_vip)"""
