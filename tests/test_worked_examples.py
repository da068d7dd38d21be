"""Tests for easily misunderstood business rules, using small inputs and hand-computed expected results."""

from decimal import Decimal

import pytest

from annalake.catalog import JOBS
from annalake.functions.calendar import Years
from annalake.legacy.flows import legacy_flow
from annalake.plans.flows import build_subflow
from annalake.plans.runs import run_flow
from annalake.sources.feeds import BILLING, ISSUE, MASTER, PAYMENT, TRAFFIC
from annalake.sources.tables import Warehouse
from annalake.vault import model
from annalake.vault.loads import read_versions
from tests.support.compare import assert_rows_equal
from tests.support.feeds import at, write_feeds

OPEN_END_DATE = at("2999-12-31")
GIB = 1024**3


def start_of_year(year):
    return at(f"{year}-01-01")


def end_of_year(year):
    return at(f"{year}-12-31T23:59:59")


def listed(year, **attributes):
    return {
        "user_id": 1,
        "snapshot_year": year,
        "hashsum": str(attributes),
        **attributes,
    }


def make_payment(pay_date, **columns):
    return {"pay_doc_num": 7, "pay_date": at(pay_date), **columns}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, feeds: JOBS[job](spark, write_feeds(tmp_path, feeds))


def test_ticket_deduplication_prefers_open_record_over_closed(run):
    ticket = {"hashsum": "t", "start_time": at("2014-02-01")}
    stored_df = run(
        "ods_issue", {ISSUE: [{**ticket, "end_time": at("2014-02-03")}, ticket]}
    )
    assert_rows_equal(
        stored_df.select("end_time", "del_ind"), [(None, 0), (at("2014-02-03"), 1)]
    )


def test_legacy_links_treat_null_as_valid_foreign_key(spark, tmp_path):
    payments = [
        make_payment("2013-03-01"),
        make_payment("2013-03-01"),
        make_payment("2014-03-01", user_id=1, billing_period="2014-02"),
    ]
    ticket = {"hashsum": "t", "start_time": at("2013-05-01")}
    tickets = [{**ticket, "service": "tv"}, {**ticket, "end_time": at("2015-05-01")}]
    flow = legacy_flow(
        write_feeds(tmp_path / "source", {PAYMENT: payments, ISSUE: tickets})
    )
    null_key_version = (7, None, start_of_year(2013), end_of_year(2013))
    expected = {
        model.LINK_PAYMENT_USER: [
            null_key_version,
            null_key_version,
            (7, 1, start_of_year(2014), OPEN_END_DATE),
        ],
        model.LINK_PAYMENT_PERIOD: [
            null_key_version,
            null_key_version,
            (7, "2014-02", start_of_year(2014), OPEN_END_DATE),
        ],
        model.LINK_PAYMENT_DOC_TYPE: [(7, None, start_of_year(2013), OPEN_END_DATE)]
        * 2,
        model.LINK_ISSUE_USER: [("t", None, start_of_year(2013), OPEN_END_DATE)],
        model.LINK_ISSUE_SERVICE: [
            ("t", "tv", start_of_year(2013), end_of_year(2014)),
            ("t", None, start_of_year(2015), OPEN_END_DATE),
        ],
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for name, tables in {
        "ods": ["ods_payment", "ods_issue"],
        "links": [link.name for link in expected],
    }.items():
        run_flow(warehouse, build_subflow(flow, name, tables), Years(2013, 2017))
    for link, expected_rows in expected.items():
        assert_rows_equal(read_versions(warehouse, link), expected_rows, link.name)


def test_fact_attributes_amounts_tickets_and_traffic_to_billing_years(run):
    """The January 2014 bill is issued in 2013 and reissued in 2014, so it is counted in both runs.

    No 2013 period is ever billed, so that year's ticket and traffic have no matching billing year and are excluded.
    """
    bill = {"user_id": 1, "billing_period": "2014-01", "service": "tv", "tariff": "s"}
    bill_versions = [("2013-12-01", 900), ("2013-12-20", 1000), ("2014-02-01", 1500)]
    event_dates = ("2013-05-01", "2014-05-01")
    feeds = {
        MASTER: [listed(2013), listed(2014)],
        BILLING: [
            {**bill, "created_at": at(day), "amount": Decimal(amount)}
            for day, amount in bill_versions
        ],
        PAYMENT: [
            make_payment(
                "2014-02-02", user_id=1, billing_period="2014-01", amount=Decimal(500)
            ),
            make_payment(
                "2014-02-02",
                user_id=1,
                billing_period="2014-07",
                amount=Decimal(8000),
                pay_doc_num=8,
            ),
        ],
        ISSUE: [
            {"user_id": 1, "hashsum": day, "start_time": at(day)} for day in event_dates
        ],
        TRAFFIC: [
            {
                "user_id": 1,
                "timestamp_src": at(day),
                "bytes_sent": GIB,
                "bytes_received": GIB,
            }
            for day in event_dates
        ],
    }
    fact_df = run("dm_fact_year", feeds).drop(
        "legal_type", "district", "billing_mode", "reg_year_month", "is_vip"
    )
    assert_rows_equal(
        fact_df,
        [
            (start_of_year(2013), 2014, 1, 0, 0, 0),
            (start_of_year(2014), 2014, 1.5, 0.5, 1, 2),
        ],
    )
