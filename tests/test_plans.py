"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from annalake.catalog import JOBS
from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.legacy.rules import first_batch_for_new_keys
from annalake.ods.batches import flag_batch_duplicates, live_rows, read_batches
from annalake.operators.running import with_running_aggregates
from annalake.operators.skew import detect_skewed_keys
from annalake.sources import histories
from annalake.sources.feeds import BILLING, FEEDS, TRAFFIC
from annalake.sources.tables import Warehouse
from annalake.vault import inputs
from annalake.vault.history import build_history_from_feed
from annalake.vault.model import SAT_BILLING_PROP, SAT_DEVICE
from tests.support.compare import assert_rows_equal, get_physical_plan


def test_live_rows_are_reduced_before_single_shuffle(spark, sample):
    plan = get_physical_plan(
        live_rows(
            read_batches(spark, sample, TRAFFIC, BUSINESS_YEARS), TRAFFIC, "load_dttm"
        )
    )
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)
    assert "GreaterThanOrEqual(timestamp_src" in before_shuffle
    assert "device_ip_addr" not in plan and "src_name" not in plan


def test_flagging_duplicates_shuffles_once_without_skewed_keys(spark, sample):
    flagged_df = flag_batch_duplicates(
        read_batches(spark, sample, BILLING, BUSINESS_YEARS), BILLING
    )
    assert get_physical_plan(flagged_df).count("Exchange") == 1


def test_traffic_measure_avoids_sort(spark, sample):
    assert "Sort" not in get_physical_plan(JOBS["measure_traffic"](spark, sample))


def test_yearly_report_avoids_cross_joins_single_partition_and_python_udfs(
    spark, sample
):
    plan = get_physical_plan(JOBS["mart_yearly_report"](spark, sample))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


def test_incremental_run_prunes_closed_history_partitions(spark, sample, tmp_path):
    JOBS["sat_device"](spark, sample, Years(2013, 2016), str(tmp_path))
    open_versions_df = histories.read_versions_open_before(
        Warehouse(spark, str(tmp_path)).table("sat_device"), Years(2017, 2017)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*end_year#\d+ >= 2017",
        get_physical_plan(open_versions_df),
    )


def test_existing_legacy_keys_are_deduplicated_before_anti_join(spark):
    df = spark.range(10).selectExpr("id % 3 AS key", "2014 AS run_year")
    _, _, existing_keys_plan = get_physical_plan(
        first_batch_for_new_keys(df, detect_skewed_keys(df, ["key"]), df)
    ).partition("Range (")
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate\(keys=\[key", existing_keys_plan
    )


def test_late_arrival_audit_scans_each_feed_once(spark, sample):
    scanned_tables = re.findall(
        r"FileScan .*?/(\w+)\.parquet",
        get_physical_plan(JOBS["audit_late_arrivals"](spark, sample)),
    )
    assert sorted(scanned_tables) == sorted(feed.table for feed in FEEDS)


def test_posting_conflicts_reuse_variants_without_rescanning_feed(spark, sample):
    assert "stg_payment" not in get_physical_plan(
        JOBS["payment_posting_conflicts"](spark, sample)
    )


def test_fact_inputs_deduplicate_each_feed_once(spark, sample, monkeypatch):
    deduplicated_feeds = []

    def live_rows_spy(batches, feed, *columns):
        deduplicated_feeds.append(feed.name)
        return live_rows(batches, feed, *columns)

    monkeypatch.setattr(inputs, "live_rows", live_rows_spy)
    JOBS["dm_fact_year"](spark, sample)
    assert sorted(deduplicated_feeds) == ["billing", "issue", "payment", "traffic"]


@pytest.mark.parametrize(
    "table", [SAT_DEVICE, SAT_BILLING_PROP], ids=lambda table: table.name
)
def test_deduplication_and_versioning_share_one_shuffle_for_non_skewed_keys(
    spark, sample, table
):
    history_df = build_history_from_feed(spark, sample, BUSINESS_YEARS, table)
    non_skewed_plan, _, _ = get_physical_plan(history_df).partition("FileScan")
    assert non_skewed_plan.count("Exchange") == 1


def test_isolated_non_skewed_keys_are_shuffled_once_across_steps(spark):
    df = spark.range(100).selectExpr("if(id < 50, 0, id) AS key", "id", "1L AS total")

    def with_key_totals(keys, subset_df):
        return with_running_aggregates(
            with_running_aggregates(subset_df, keys, ["id"], {"total": F.sum}),
            keys,
            [F.desc("id")],
            {"total": F.max},
        )

    totals_df = detect_skewed_keys(df, ["key"]).apart(with_key_totals, df)
    non_skewed_plan, _, _ = get_physical_plan(totals_df).partition("Range (")
    assert non_skewed_plan.count("Exchange") == 1
    assert_rows_equal(
        totals_df,
        [
            (0, row_id, 50) if row_id < 50 else (row_id, row_id, 1)
            for row_id in range(100)
        ],
    )
