"""Test that streaming results are exact regardless of arrival order, micro-batch boundaries and restarts."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from annalake.catalog import JOBS
from annalake.sources.feeds import BILLING, ISSUE, MASTER, PAYMENT, TRAFFIC
from annalake.sources.folders import Folder
from annalake.sources.tables import StoredTable
from annalake.streaming import micro_batches
from tests.support.compare import assert_matches_sql, get_job_sql
from tests.support.feeds import generate_edge_case_feeds, write_feed
from tests.support.parallel import start_cases

STREAMS = {
    "stream_payment_upsert": [PAYMENT],
    "stream_device_hub": [TRAFFIC],
    "stream_device_holder": [TRAFFIC],
    "stream_master_merge": [MASTER],
    "stream_daily_usage": [TRAFFIC],
    "stream_device_sessions": [TRAFFIC],
    "stream_bill_payment_match": [BILLING, PAYMENT],
    "stream_ticket_state": [ISSUE],
}
ONE_FILE_AT_A_TIME = micro_batches.Pace(files_per_batch=1)


def test_recovers_from_crash_in_first_micro_batch(
    spark, awkward, tmp_path, monkeypatch
):
    def simulate_crash(*args, **kwargs):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "overwrite", simulate_crash)
        JOBS["stream_daily_usage"](spark, awkward, folder=str(tmp_path))
    recovered_df = JOBS["stream_daily_usage"](spark, awkward, folder=str(tmp_path))
    assert_matches_sql(recovered_df, get_job_sql("stream_daily_usage"), awkward)


def test_master_merge_handles_out_of_order_snapshots_and_missing_years(spark, tmp_path):
    source = tmp_path / "source"
    rows = generate_edge_case_feeds(seed=3)[MASTER]
    for year in (2016, 2014):
        write_feed(
            source,
            MASTER,
            [row for row in rows if row["snapshot_year"] == year],
            part=year,
        )
        history_df = JOBS["stream_master_merge"](
            spark, str(source), folder=str(tmp_path / "warehouse")
        )
        assert_matches_sql(history_df, get_job_sql("stream_master_merge"), source)


def run_stream_with_crashes(spark, job, root, crash_points):
    """Write randomly ordered feeds in three chunks, restarting the stream after each crash until all are processed."""
    source = root / "source"
    folder = str(root / "warehouse")
    feeds = {
        feed: random.Random(2).sample(rows, len(rows))
        for feed, rows in generate_edge_case_feeds(seed=2).items()
    }

    def write_chunk(part, row_slice):
        for feed in STREAMS[job]:
            write_feed(source, feed, feeds[feed][row_slice], part)

    def run_stream():
        return JOBS[job](spark, str(source), folder=folder, pace=ONE_FILE_AT_A_TIME)

    write_chunk(0, slice(20))
    assert_matches_sql(run_stream(), get_job_sql(job), source)

    write_chunk(1, slice(20, -10))
    write_chunk(2, slice(-10, None))
    crash_points[folder] = set()
    result_df, restarts = None, 0
    while result_df is None:
        try:
            result_df = run_stream()
        except StreamingQueryException as exc:
            restarts += 1
            assert "power cut" in str(exc)
    assert restarts == len(crash_points[folder]) >= 2
    assert_matches_sql(result_df, get_job_sql(job), source)


@pytest.fixture(scope="module")
def interrupted_streams(request, spark, tmp_path_factory):
    """Start the streams, injecting a failure after each new commit to a warehouse registered in ``crash_points``."""
    original_publish = Folder.publish_text
    crash_points = {}

    def publish_and_fail(folder, name, text):
        original_publish(folder, name, text)
        commit_key = (name.partition("/")[0], str(json.loads(text).get("stamp")))
        if folder.url in crash_points and commit_key not in crash_points[folder.url]:
            crash_points[folder.url].add(commit_key)
            raise OSError("power cut")

    root = tmp_path_factory.mktemp("streams")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_and_fail)
        patch.setattr(micro_batches, "APPENDS_PER_COMPACTION", 1)
        yield from start_cases(
            request,
            lambda job: run_stream_with_crashes(spark, job, root / job, crash_points),
        )


@pytest.mark.parametrize("job", STREAMS)
def test_handles_out_of_order_input_and_crash_after_every_commit(
    request, interrupted_streams, job
):
    interrupted_streams[request.node.nodeid].result()
