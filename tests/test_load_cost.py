"""Test the shuffle, write and per-task costs of loads. All subscribers, devices and bills are synthetic."""

import os
import re
import time
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from annalake.catalog import JOBS
from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.functions.keys import digest
from annalake.ods.batches import read_batches
from annalake.operators import sieve, skew
from annalake.operators.versions import sparse_versions
from annalake.plans.flows import build_ods_flow
from annalake.plans.runs import Flow, run_flow
from annalake.plans.tasks import load_table
from annalake.session import LOAD_SETTINGS
from annalake.sources.feeds import BILLING, TRAFFIC
from annalake.sources.tables import StoredTable, Warehouse
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    get_job_sql,
)
from tests.support.feeds import at, write_feeds


def test_stored_digest_uses_under_18_bytes_per_row(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1).select("id", digest("id").alias("key"))
    table = Warehouse(spark, str(tmp_path)).table("keys")
    table.overwrite(df)
    assert_rows_equal(table.read(), df)
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 18 * 50_000
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        name
        for local_dir in local_dirs
        for _, _, names in os.walk(local_dir)
        for name in names
        if "shuffle_" in name
    }


def test_run_flow_cleans_up_shuffle_files_and_restores_config(spark, awkward, tmp_path):
    initial_files = list_shuffle_files(spark)
    initial_settings = [spark.conf.get(name) for name in LOAD_SETTINGS]
    run_flow(Warehouse(spark, str(tmp_path)), build_ods_flow(awkward), BUSINESS_YEARS)
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= initial_files
    assert [spark.conf.get(name) for name in LOAD_SETTINGS] == initial_settings


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable small-table optimizations so that loads use their large-table code paths."""
    monkeypatch.setattr(skew, "ONE_TASK_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of the latest write to each stored table."""
    plans, original_write = {}, StoredTable._write

    def write_spy(table, df, *args, **kwargs):
        plans[table.name] = get_physical_plan(df)
        original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "_write", write_spy)
    return plans


def test_prefilter_keeps_all_matching_keys_at_any_cardinality(
    spark, as_if_large, monkeypatch
):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b"), (2, None), (3, "c")], "x long, y string"
    )
    other_df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (None, "b"), (4, "d")], "x long, y string"
    )
    assert_rows_equal(
        sieve.prefilter_by_key_hash(df, other_df, ["x", "y"]),
        [(1, "a"), (1, "a"), (None, "b")],
    )
    monkeypatch.setattr(sieve, "MOST_SHARED_KEYS", 1)
    assert_rows_equal(sieve.prefilter_by_key_hash(df, other_df, ["x", "y"]), df)


@pytest.mark.parametrize(
    "job", ["sat_billing_prop", "sat_payment_prop", "sat_issue_prop"]
)
def test_incremental_satellite_load_uses_only_broadcast_joins(
    spark, awkward, tmp_path, as_if_large, write_plans, job
):
    for years in (Years(2013, 2015), Years(2016, 2017), Years(2017, 2017)):
        history_df = JOBS[job](spark, awkward, years, str(tmp_path))
    assert_matches_sql(history_df, get_job_sql(job), awkward)
    assert set(re.findall(r"\w+Join", write_plans[job])) == {"BroadcastHashJoin"}


@pytest.mark.parametrize("job", ["hub_billing", "hub_payment"])
def test_incremental_hub_load_uses_only_broadcast_joins(
    spark, awkward, tmp_path, as_if_large, write_plans, job
):
    for years in (Years(2013, 2016), Years(2017, 2017)):
        hub_df = JOBS[job](spark, awkward, years, str(tmp_path))
    assert_matches_sql(hub_df, get_job_sql(job), awkward)
    assert set(re.findall(r"\w+Join", write_plans[job])) == {"BroadcastHashJoin"}


@pytest.fixture
def regulars(tmp_path):
    """Write feeds for 40 subscribers, each with a usage record and a bill in every month of 2013."""
    user_dates = [
        (user_id, at(f"2013-{month:02}-05"))
        for month in range(1, 13)
        for user_id in range(40)
    ]
    rows_by_feed = {
        TRAFFIC: [
            {"user_id": user_id, "device_id": f"d{user_id}", "timestamp_src": day}
            for user_id, day in user_dates
        ],
        BILLING: [
            {"user_id": user_id, "billing_period": f"{day:%Y-%m}", "created_at": day}
            for user_id, day in user_dates
        ],
    }
    return write_feeds(tmp_path / "feeds", rows_by_feed)


def get_contiguous_subscriber_runs(table_dir):
    """Return sorted user IDs, one for each contiguous run of a subscriber's rows in the table's files."""
    user_ids_per_file = (
        pq.ParquetFile(path).read(["user_id"])["user_id"].to_pylist()
        for path in table_dir.rglob("*.parquet")
    )
    return sorted(
        user_id for user_ids in user_ids_per_file for user_id, _ in groupby(user_ids)
    )


def test_ods_load_clusters_rows_by_subscriber(
    spark, regulars, tmp_path, many_partitions
):
    run_flow(
        Warehouse(spark, str(tmp_path)),
        build_ods_flow(regulars, [TRAFFIC, BILLING]),
        Years(2013, 2013),
    )
    for table in ("ods_traffic", "ods_billing"):
        assert get_contiguous_subscriber_runs(tmp_path / table) == list(
            range(40)
        ), table


def test_load_writes_year_partitions_without_sorting(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "int(2013 + id % 5) AS run_year")

    def load(warehouse, years):
        warehouse.table("numbers").replace_partitions(df, "run_year", years)

    warehouse = Warehouse(spark, str(tmp_path))
    run_flow(warehouse, Flow("numbers", {"only": {"numbers": load}}), BUSINESS_YEARS)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_rows_equal(warehouse.read("numbers"), df)


def test_single_table_vault_loads_cluster_bills_by_subscriber(
    spark, regulars, tmp_path, many_partitions
):
    load_table(spark, str(tmp_path), "ods_billing", 2013, regulars)
    for table in ("hub_billing", "sat_billing_prop", "link_billing_user"):
        load_table(spark, str(tmp_path), table, 2013)
        assert get_contiguous_subscriber_runs(tmp_path / table) == list(
            range(40)
        ), table


def test_sparse_versions_shuffles_tracked_columns_once(spark):
    days = [at(f"2013-01-0{day}") for day in (1, 2, 3, 4)]
    rows = [(1, value, day) for value, day in zip((None, None, "a", "a"), days)]
    df = spark.createDataFrame(rows, "key int, value string, eff_dt timestamp_ntz")
    versions_df = sparse_versions(df, ["key"], ["value"])
    _, pre_shuffle_plan = get_physical_plan(versions_df).split("Exchange")
    assert "struct(" not in pre_shuffle_plan
    assert_rows_equal(
        versions_df.select("value", "eff_dt"), [(None, days[0]), ("a", days[2])]
    )


def test_asof_join_partition_count_scales_with_row_count(spark, awkward, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    row_count = read_batches(spark, awkward, TRAFFIC, BUSINESS_YEARS).count()
    result_df = JOBS["asof_traffic_account"](spark, awkward)
    partition_counts = re.findall(
        r"hashpartitioning\(user_id#\w+, (?:_stretch#\d+, )?(\d+)\)",
        get_physical_plan(result_df),
    )
    assert (
        len(partition_counts) >= 2
        and sorted(map(int, partition_counts))[-2] > row_count / 5
    )
    assert_matches_sql(result_df, get_job_sql("asof_traffic_account"), awkward)


@pytest.mark.parametrize("job", ["sat_traffic_prop", "sat_billing_prop"])
def test_satellites_loaded_from_feeds_cluster_rows_by_subscriber(
    spark, regulars, tmp_path, many_partitions, job
):
    JOBS[job](spark, regulars, folder=str(tmp_path))
    assert get_contiguous_subscriber_runs(tmp_path / job) == list(range(40))
