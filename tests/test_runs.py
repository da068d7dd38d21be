"""Tests for load ordering and run state tracking, using a minimal flow."""

from dataclasses import replace
from functools import partial

import pytest

from annalake.functions.calendar import Years
from annalake.plans.runs import (
    Flow,
    LoadOrderError,
    RunJournal,
    catch_up,
    get_loaded_years,
    run_flow,
)
from annalake.sources.tables import Warehouse


class RecordingFlow:
    """A three-table flow that records its loads and raises for any table listed in ``broken``."""

    def __init__(self):
        self.loads, self.broken = [], set()
        layers = {"first": ["a"], "second": ["b", "c"]}
        self.flow = Flow(
            "toy",
            {
                name: {t: partial(self.load, t) for t in tables}
                for name, tables in layers.items()
            },
        )

    def load(self, table, warehouse, years):
        if table in self.broken:
            raise OSError(f"{table} is unreachable")
        warehouse.table(table).overwrite(warehouse.spark.range(0))
        self.loads.append(f"{table}{years}")


@pytest.fixture
def toy():
    return RecordingFlow()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_restart_runs_only_unfinished_loads_then_remaining_years(warehouse, toy):
    run_flow(warehouse, toy.flow, Years(2013, 2013))
    toy.broken = {"b"}
    with pytest.raises(OSError):
        catch_up(warehouse, toy.flow, Years(2013, 2015), years_per_run=1)
    assert RunJournal(warehouse, "toy").finished_years() == {2013}
    assert [get_loaded_years(warehouse.table(table)) for table in "abc"] == [
        {2013, 2014},
        {2013},
        {2013, 2014},
    ]

    restarted = RecordingFlow()
    catch_up(warehouse, restarted.flow, Years(2013, 2015), years_per_run=1)
    assert restarted.loads[:2] == ["b2014", "a2015"]
    assert sorted(restarted.loads[2:]) == ["b2015", "c2015"]
    assert RunJournal(warehouse, "toy").finished_years() == {2013, 2014, 2015}


def test_logs_and_errors_include_table_name(warehouse, toy, caplog):
    toy.broken = {"b"}
    with caplog.at_level("INFO", "annalake"), pytest.raises(
        OSError, match="while loading b 2013-2014"
    ):
        run_flow(warehouse, toy.flow, Years(2013, 2014))
    assert (
        "loaded c 2013-2014" in caplog.text
        and "failed to load b 2013-2014" in caplog.text
    )


def test_resumes_interrupted_rerun_of_finished_year(warehouse, toy):
    run_flow(warehouse, toy.flow, Years(2013, 2013))
    run_flow(warehouse, toy.flow, Years(2013, 2013), stop_after="first")
    toy.loads.clear()
    catch_up(warehouse, toy.flow, Years(2013, 2013))
    assert sorted(toy.loads) == ["b2013", "c2013"]


def test_rejects_new_year_while_previous_year_is_unfinished(warehouse, toy):
    run_flow(warehouse, toy.flow, Years(2013, 2013), stop_after="first")
    with pytest.raises(LoadOrderError, match="2013 has not finished"):
        run_flow(warehouse, toy.flow, Years(2014, 2014))


def test_run_cannot_skip_years_or_end_before_latest_loaded_year(warehouse, toy):
    run_flow(warehouse, toy.flow, Years(2013, 2014))
    with pytest.raises(LoadOrderError, match="2015 has not finished"):
        run_flow(warehouse, toy.flow, Years(2016, 2016))
    with pytest.raises(LoadOrderError, match="must reach that year"):
        run_flow(warehouse, toy.flow, Years(2013, 2013))
    run_flow(warehouse, replace(toy.flow, grows_only=True), Years(2013, 2013))
    run_flow(warehouse, toy.flow, Years(2015, 2015))


def test_rejects_mixing_legacy_and_regular_rules(warehouse, toy):
    run_flow(warehouse, toy.flow, Years(2013, 2013))
    with pytest.raises(LoadOrderError, match="loaded by the regular rules"):
        run_flow(warehouse, replace(toy.flow, legacy=True), Years(2014, 2014))


def test_flow_fails_when_upstream_table_is_not_loaded(warehouse, toy):
    with pytest.raises(LoadOrderError, match="upstream does not hold"):
        run_flow(warehouse, replace(toy.flow, needs=("upstream",)), Years(2013, 2013))
    assert toy.loads == []
