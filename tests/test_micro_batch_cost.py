"""Check that a micro-batch writes only changed rows and prunes year partitions it cannot affect."""

import re
from collections import Counter
from functools import partial

import pytest

from annalake import session
from annalake.catalog import JOBS
from annalake.sources.feeds import BILLING, ISSUE, PAYMENT, TRAFFIC
from annalake.sources.tables import Warehouse
from annalake.streaming import payments, tickets, usage
from annalake.vault.holders import HOLDER_HISTORY
from tests.support.compare import (
    assert_matches_sql,
    get_physical_plan,
    count_last_written_rows,
    get_job_sql,
)
from tests.support.feeds import at, generate_edge_case_feeds, write_feed

SIGHTINGS_TABLE = "device_holder_sightings"
EVENT_TIME = at("2017-09-09T09:00")
TRAFFIC_RECORD = {
    "user_id": 1,
    "device_id": "gateway",
    "timestamp_src": EVENT_TIME,
    "bytes_sent": 1,
    "bytes_received": 1,
}
BILLING_RECORD = {
    "user_id": 1,
    "billing_period": "2017-01",
    "service": "tv",
    "tariff": "s",
    "created_at": EVENT_TIME,
}

# Per streaming job: target table, source feed, new row, and tables whose scans must be pruned to the latest year.
CASES = {
    "stream_payment_upsert": (
        payments.LIVE_PAYMENTS,
        PAYMENT,
        {"pay_doc_num": 0, "pay_date": EVENT_TIME},
        [],
    ),
    "stream_device_hub": (
        usage.DEVICE_HUB,
        TRAFFIC,
        {**TRAFFIC_RECORD, "device_id": "new"},
        [],
    ),
    "stream_device_holder": (
        HOLDER_HISTORY,
        TRAFFIC,
        {**TRAFFIC_RECORD, "user_id": 77},
        [HOLDER_HISTORY, SIGHTINGS_TABLE],
    ),
    "stream_daily_usage": (usage.DAILY_USAGE, TRAFFIC, TRAFFIC_RECORD, []),
    "stream_device_sessions": (
        usage.SESSIONS,
        TRAFFIC,
        TRAFFIC_RECORD,
        [usage.SESSIONS],
    ),
    "stream_bill_payment_match": (
        payments.BILL_MATCHES,
        BILLING,
        BILLING_RECORD,
        ["bill_payment_entries"],
    ),
    "stream_ticket_state": (
        tickets.TICKET_STATE,
        ISSUE,
        {"hashsum": "t1", "end_time": EVENT_TIME},
        [],
    ),
}


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory):
    """Run each streaming job on an initial batch and return its directory and result rows, keyed by job name."""
    root = tmp_path_factory.mktemp("micro_batches")
    rows_by_feed = generate_edge_case_feeds(seed=4)

    def run_initial_batch(job):
        for feed, rows in rows_by_feed.items():
            write_feed(root / job / "source", feed, rows, part=0)
        return (
            root / job,
            JOBS[job](
                spark, str(root / job / "source"), folder=str(root / job / "warehouse")
            ).collect(),
        )

    return dict(
        zip(
            CASES,
            session.run_concurrently(
                spark, [partial(run_initial_batch, job) for job in CASES]
            ),
        )
    )


@pytest.mark.parametrize("job", CASES)
def test_single_row_batch_writes_only_changed_keys_and_prunes_partitions(
    spark, caught_up, monkeypatch, job
):
    (job_dir, initial_rows), (table, feed, new_row, pruned_tables) = (
        caught_up[job],
        CASES[job],
    )
    plans, original_copy_into = [], session._copy_into
    monkeypatch.setattr(
        session,
        "_copy_into",
        lambda target, df: plans.append(get_physical_plan(df))
        or original_copy_into(target, df),
    )

    write_feed(job_dir / "source", feed, [new_row], part=1)
    result_df = JOBS[job](
        spark, str(job_dir / "source"), folder=str(job_dir / "warehouse")
    )
    assert_matches_sql(result_df, get_job_sql(job), job_dir / "source")

    changed_count = (Counter(result_df.collect()) - Counter(initial_rows)).total()
    assert (
        0
        < changed_count
        <= count_last_written_rows(Warehouse(spark, str(job_dir / "warehouse")), table)
        <= 2 * changed_count
        <= 4
    )
    for name in pruned_tables:
        partition_filters = re.findall(
            rf"FileScan .*/{name}/write=1-.*PartitionFilters: \[([^]]*)",
            "\n".join(plans),
        )
        assert partition_filters and all(
            re.search(r"run_year#\d+ >= 2017", predicate)
            for predicate in partition_filters
        ), name
