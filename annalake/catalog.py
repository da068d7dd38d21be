"""Registry of all jobs by name. Each job takes a SparkSession and the source folder, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from annalake.analytics.billing import (
    bill_amount_history,
    billing_as_known,
    billing_restated,
    tariff_moves,
)
from annalake.analytics.contacts import asof_issue_contact, asof_traffic_account
from annalake.analytics.devices import (
    address_conflicts,
    address_versions_by_holder,
    device_holder_late_repair,
    device_timeline,
)
from annalake.analytics.estimates import (
    approx_active_counts,
    approx_delivery_delay,
    approx_heavy_keys,
)
from annalake.analytics.ledger import (
    bill_settlement,
    unbilled_usage,
    user_monthly_balance,
)
from annalake.analytics.payments import payment_current_view, payment_posting_conflicts
from annalake.analytics.subscribers import (
    cohort_retention,
    master_change_feed,
    top_traffic_users,
    user_point_in_time,
)
from annalake.analytics.tickets import issue_backlog_daily
from annalake.analytics.ties import former_user_distance, same_as_user_groups
from annalake.audits.codes import (
    audit_code_spellings,
    audit_master_hashes,
    audit_period_repairs,
)
from annalake.audits.feeds import (
    audit_batch_reconciliation,
    audit_orphan_keys,
    audit_source_validation,
)
from annalake.audits.warehouse import (
    audit_fact_leakage,
    audit_history_integrity,
    audit_late_arrivals,
)
from annalake.learning.churn import churn_score
from annalake.learning.forecast import billing_forecast
from annalake.learning.routing import issue_service_routing
from annalake.learning.segments import usage_segments
from annalake.legacy.jobs import (
    hub_device_literal,
    legacy_fact_inflation,
    link_payment_user_literal,
    ods_mdm_user_literal,
    sat_billing_per_close_missing_literal,
    sat_device_literal,
    sat_user_mdm_literal,
    warehouse_literal,
)
from annalake.mart.jobs import (
    billing_calendar,
    dm_code_dimensions,
    dm_dim_reg_per,
    dm_fact_year,
    mart_subtotals,
    mart_yearly_report,
    measure_billing,
    measure_issue,
    measure_payment,
    measure_traffic,
    user_year_measures,
)
from annalake.ods.jobs import (
    ods_billing,
    ods_issue,
    ods_issue_superseded,
    ods_late_reload,
    ods_mdm_user,
    ods_payment,
    ods_traffic,
)
from annalake.plans.tasks import mart_only_load, warehouse_task_rerun
from annalake.plans.warehouse import (
    vault_only_load,
    warehouse_backfill,
    warehouse_late_reload,
    warehouse_next_year,
    warehouse_restart,
)
from annalake.streaming.master import stream_master_merge
from annalake.streaming.payments import stream_bill_payment_match, stream_payment_upsert
from annalake.streaming.tickets import stream_ticket_state
from annalake.streaming.usage import (
    stream_daily_usage,
    stream_device_holder,
    stream_device_hub,
    stream_device_sessions,
)
from annalake.vault.jobs import (
    hub_billing,
    hub_device,
    hub_event_codes,
    hub_issue,
    hub_master_codes,
    hub_payment,
    hub_traffic,
    hub_user,
    keyed_billing_view,
    link_billing,
    link_device_user,
    link_fixed_term,
    link_issue,
    link_payment,
    link_renewed_term,
    link_traffic_user,
    link_user_profile,
    sat_billing_per,
    sat_billing_per_close_missing,
    sat_billing_prop,
    sat_device,
    sat_issue_prop,
    sat_payment_prop,
    sat_reg_per,
    sat_traffic_prop,
    sat_user_mdm,
    sat_user_prop,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        warehouse_backfill,
        warehouse_next_year,
        warehouse_restart,
        warehouse_late_reload,
        warehouse_task_rerun,
        vault_only_load,
        mart_only_load,
        ods_payment,
        ods_billing,
        ods_traffic,
        ods_issue,
        ods_mdm_user,
        ods_late_reload,
        ods_issue_superseded,
        hub_user,
        hub_master_codes,
        hub_payment,
        hub_billing,
        hub_traffic,
        hub_issue,
        hub_device,
        hub_event_codes,
        keyed_billing_view,
        sat_user_mdm,
        sat_reg_per,
        sat_user_prop,
        sat_device,
        sat_payment_prop,
        sat_billing_prop,
        sat_traffic_prop,
        sat_issue_prop,
        sat_billing_per,
        sat_billing_per_close_missing,
        link_payment,
        link_billing,
        link_issue,
        link_traffic_user,
        link_device_user,
        link_fixed_term,
        link_user_profile,
        link_renewed_term,
        dm_fact_year,
        dm_code_dimensions,
        dm_dim_reg_per,
        measure_billing,
        measure_payment,
        measure_issue,
        measure_traffic,
        user_year_measures,
        mart_yearly_report,
        mart_subtotals,
        billing_calendar,
        ods_mdm_user_literal,
        hub_device_literal,
        sat_device_literal,
        sat_user_mdm_literal,
        link_payment_user_literal,
        warehouse_literal,
        sat_billing_per_close_missing_literal,
        legacy_fact_inflation,
        audit_period_repairs,
        audit_code_spellings,
        audit_master_hashes,
        audit_batch_reconciliation,
        audit_source_validation,
        audit_orphan_keys,
        audit_history_integrity,
        audit_fact_leakage,
        audit_late_arrivals,
        billing_restated,
        billing_as_known,
        bill_amount_history,
        tariff_moves,
        asof_issue_contact,
        asof_traffic_account,
        address_versions_by_holder,
        device_timeline,
        address_conflicts,
        device_holder_late_repair,
        approx_active_counts,
        approx_delivery_delay,
        approx_heavy_keys,
        user_monthly_balance,
        bill_settlement,
        unbilled_usage,
        payment_current_view,
        payment_posting_conflicts,
        user_point_in_time,
        master_change_feed,
        cohort_retention,
        top_traffic_users,
        issue_backlog_daily,
        same_as_user_groups,
        former_user_distance,
        stream_master_merge,
        stream_payment_upsert,
        stream_bill_payment_match,
        stream_ticket_state,
        stream_device_hub,
        stream_device_holder,
        stream_daily_usage,
        stream_device_sessions,
        churn_score,
        billing_forecast,
        issue_service_routing,
        usage_segments,
    )
}
