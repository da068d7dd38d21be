"""Tests for reloads and incremental yearly loads of individual tables."""

import pytest

from annalake.catalog import JOBS
from annalake.functions.calendar import Years
from annalake.ods import jobs as ods
from annalake.ods.sql import ODS_BILLING, ODS_ISSUE
from annalake.sources.feeds import BILLING, EVENT_FEEDS, ISSUE
from annalake.sources.tables import Warehouse
from tests.support.compare import assert_matches_sql, assert_rows_equal, get_job_sql
from tests.support.feeds import at, write_feeds


def list_partition_files(df, year):
    return {path for path in df.inputFiles() if f"_year={year}" in path}


def test_empty_batch_clears_only_its_partition(spark, awkward, empty, tmp_path):
    loaded_df = ods.ods_billing(spark, awkward, folder=str(tmp_path))
    reloaded_df = ods.ods_billing(spark, empty, Years(2015, 2015), str(tmp_path))
    assert_rows_equal(reloaded_df, loaded_df.filter("year(tech_dt) != 2015"))


def test_ticket_years_can_be_loaded_in_any_order(spark, awkward, tmp_path):
    for years in (
        Years(2016, 2017),
        Years(2013, 2014),
        Years(2015, 2015),
        Years(2014, 2014),
    ):
        tickets_df = ods.ods_issue(spark, awkward, years, str(tmp_path))
    assert_matches_sql(tickets_df, ODS_ISSUE, awkward)


def test_redelivered_ticket_rewrites_only_partitions_with_its_flagged_rows(
    spark, tmp_path
):
    ticket_years = [("a", 2013), ("a", 2013), ("b", 2014), ("b", 2014), ("a", 2015)]
    rows = [
        {"hashsum": ticket, "start_time": at(f"{year}-05-05")}
        for ticket, year in ticket_years
    ]
    source = write_feeds(tmp_path / "source", {ISSUE: rows})
    folder = str(tmp_path / "warehouse")
    before_df = ods.ods_issue(spark, source, Years(2013, 2014), folder)
    after_df = ods.ods_issue(spark, source, Years(2015, 2015), folder)
    assert_rows_equal(
        after_df.select("hashsum", "del_ind"),
        [("a", 0), ("a", 0), ("a", 0), ("b", 0), ("b", 1)],
    )
    assert list_partition_files(after_df, 2014) == list_partition_files(before_df, 2014)


def test_late_reload_skips_partitions_without_late_arrivals(spark, tmp_path):
    event_and_load_dates = [
        ("2013-05-05", "2013-05-06"),
        ("2014-05-05", "2014-05-06"),
        ("2014-06-06", "2015-01-01"),
    ]
    rows = [
        {"user_id": 1, "created_at": at(created), "load_dttm": at(loaded)}
        for created, loaded in event_and_load_dates
    ]
    source = write_feeds(tmp_path / "source", {BILLING: rows})
    folder = str(tmp_path / "warehouse")
    assert_rows_equal(
        ods.ods_late_reload(spark, source, folder=folder).select("run_year", "outcome"),
        [(2014, "replaced")],
    )
    stored_df = Warehouse(spark, folder).read("ods_billing")
    assert_matches_sql(stored_df.drop("run_year"), ODS_BILLING, source)
    assert all("write=1-" in path for path in list_partition_files(stored_df, 2013))


@pytest.mark.parametrize(
    "job", ["sat_billing_per_close_missing", "link_renewed_term", "sat_device"]
)
def test_incremental_history_load_does_not_rewrite_closed_partitions(
    spark, awkward, tmp_path, job
):
    initial_df = JOBS[job](spark, awkward, Years(2013, 2015), str(tmp_path))
    for year in (2016, 2017, 2017):
        versions_df = JOBS[job](spark, awkward, Years(year, year), str(tmp_path))
    assert_matches_sql(versions_df, get_job_sql(job), awkward)
    assert list_partition_files(versions_df, 2015) == list_partition_files(
        initial_df, 2015
    )


def test_hub_reload_of_earlier_year_is_idempotent(spark, awkward, tmp_path):
    loaded_df = JOBS["hub_payment"](spark, awkward, folder=str(tmp_path))
    assert_rows_equal(
        JOBS["hub_payment"](spark, awkward, Years(2014, 2014), str(tmp_path)), loaded_df
    )


def test_valid_and_quarantined_rows_reconcile_with_source_feed(
    spark, awkward, tmp_path
):
    JOBS["audit_source_validation"](spark, awkward, folder=str(tmp_path))
    for feed in EVENT_FEEDS:
        stored_df = Warehouse(spark, str(tmp_path)).read(f"validated_{feed.name}")
        assert_rows_equal(stored_df.select(*feed.columns), feed.read(spark, awkward))
        assert_rows_equal(
            stored_df.selectExpr("quarantined", "size(broken_rules) > 0").distinct(),
            [(0, None), (1, True)],
        )
