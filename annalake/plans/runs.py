"""Run a flow's table loads over a year range, with interrupted runs resumable from persisted state alone."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from annalake.functions.calendar import Years
from annalake.session import load_settings, run_concurrently, scratch_scope
from annalake.sources.folders import Record, RecordLog
from annalake.sources.tables import StoredTable, Warehouse

log = logging.getLogger(__name__)

# Loads one table for the given years in a single commit.
Load = Callable[[Warehouse, Years], None]

# Loads with no dependencies on each other, keyed by target table name.
Layer = Mapping[str, Load]


class LoadOrderError(RuntimeError):
    """Raised when a run would leave a gap, roll back later years or mix legacy and regular load rules."""


@dataclass(frozen=True)
class Flow:
    """An ordered set of named load layers. Each layer starts once all previous layers are committed.

    ``needs`` lists the upstream tables that another flow must load first. ``grows_only`` means that no table
    in the flow end-dates rows, so any loaded year can be rerun independently. ``any_order`` also allows years
    to be skipped. ``legacy`` marks a legacy flow: regular flows must not read or extend its tables, and it
    must not extend theirs.
    """

    name: str
    layers: Mapping[str, Layer]
    needs: tuple[str, ...] = ()
    grows_only: bool = False
    any_order: bool = False
    legacy: bool = False

    @property
    def tables(self) -> list[str]:
        return [table for layer in self.layers.values() for table in layer]


class RunJournal:
    """Persistent log of a flow's runs, with one entry when a run starts and one when it finishes."""

    def __init__(self, warehouse: Warehouse, flow_name: str):
        self._flow_name = flow_name
        self._entries = RecordLog(warehouse.root, f"_runs/{flow_name}")

    def finished_years(self) -> set[int]:
        return {
            year
            for entry in self._entries
            if entry["finished"]
            for year in get_years_for_run(entry["run"])
        }

    def stopped_run(self) -> Record | None:
        """Return the run that started but has not finished, if any."""
        entry = self._entries.latest()
        return entry["run"] if entry and not entry["finished"] else None

    def start(self, years: Years, legacy: bool) -> Record:
        entry_number = len(self._entries) + 1
        run = {
            "flow": self._flow_name,
            "number": entry_number,
            "legacy": legacy,
            **asdict(years),
        }
        self._entries.put(entry_number, {"run": run, "finished": False})
        return run

    def finish(self, run: Record) -> None:
        self._entries.put(run["number"] + 1, {"run": run, "finished": True})


def get_years_for_run(run: Record) -> Years:
    """Return the year range that a run covers."""
    return Years(run["first"], run["last"])


def get_loaded_years(table: StoredTable) -> set[int]:
    """Return the years that have been fully loaded into the table."""
    return {year for run in table.stamps() for year in get_years_for_run(run)}


def run_flow(
    warehouse: Warehouse, flow: Flow, years: Years, stop_after: str | None = None
) -> None:
    """Load ``years`` into every table of the flow in a single pass over the data.

    The years must follow those already loaded, or reload the most recent ones. If a run over the same years
    was interrupted, only its pending loads are run. ``stop_after`` names the last layer to run.
    """
    if stop_after is not None and stop_after not in flow.layers:
        raise ValueError(f"{stop_after!r} is not one of the layers {list(flow.layers)}")
    journal = RunJournal(warehouse, flow.name)
    run = journal.stopped_run()
    if run is None:
        _validate_load_order(warehouse, flow, years)
        run = journal.start(years, flow.legacy)
    elif get_years_for_run(run) != years:
        raise LoadOrderError(
            f"the run of {get_years_for_run(run)} has not finished; resume it before loading {years}"
        )

    run_warehouse = warehouse.stamped(run)
    for layer_name, layer in flow.layers.items():
        pending_tables = [
            table for table in layer if not run_warehouse.table(table).is_written
        ]
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    _run_load_with_logging, table, layer[table], run_warehouse, years
                )
                for table in pending_tables
            ],
        )
        if layer_name == stop_after:
            return
    journal.finish(run)
    log.info("finished the %s run of %s", flow.name, years)


def catch_up(
    warehouse: Warehouse, flow: Flow, years: Years, years_per_run: int | None = None
) -> None:
    """Resume any interrupted run, then backfill the requested ``years`` that have not finished loading.

    Batching several years into one run produces the same tables as one run per year, at a fraction of the cost.
    ``years_per_run`` caps the batch size, which limits the work lost when a load fails.
    """
    journal = RunJournal(warehouse, flow.name)
    interrupted_run = journal.stopped_run()
    if interrupted_run is not None:
        run_flow(warehouse, flow, get_years_for_run(interrupted_run))
    missing_years = set(years) - journal.finished_years()
    if missing_years:
        remaining_years = Years(min(missing_years), years.last)
        for batch_years in remaining_years.split(years_per_run or len(remaining_years)):
            run_flow(warehouse, flow, batch_years)


def load_missing(warehouse: Warehouse, flow: Flow, years: Years) -> None:
    """Load each table of the flow through ``years.last``, regardless of which flows loaded it before.

    Years that a table already contains are never reloaded.
    """
    interrupted_run = RunJournal(warehouse, flow.name).stopped_run()
    if interrupted_run is not None:
        run_flow(
            warehouse,
            _filter_pending_tables(
                warehouse, flow, get_years_for_run(interrupted_run).first, years
            ),
            get_years_for_run(interrupted_run),
        )
    for first_year in sorted(
        {next_year(warehouse.table(table), years) for table in flow.tables}
    ):
        if first_year <= years.last:
            run_flow(
                warehouse,
                _filter_pending_tables(warehouse, flow, first_year, years),
                Years(first_year, years.last),
            )


def next_year(table: StoredTable, years: Years) -> int:
    """Return the year after the table's latest loaded year, or ``years.first`` for a new table."""
    return max(get_loaded_years(table), default=years.first - 1) + 1


def _filter_pending_tables(
    warehouse: Warehouse, flow: Flow, year: int, years: Years
) -> Flow:
    """Return a copy of the flow restricted to the tables whose next year to load is ``year``."""
    layers = {
        layer_name: {
            table: load
            for table, load in layer.items()
            if next_year(warehouse.table(table), years) == year
        }
        for layer_name, layer in flow.layers.items()
    }
    return replace(flow, layers=layers)


def _run_load_with_logging(
    table: str, load: Load, warehouse: Warehouse, years: Years
) -> None:
    """Run one load, adding the table name to log messages, Spark job descriptions and any exception."""
    label = f"{table} {years}"
    start_time = time.monotonic()
    warehouse.spark.sparkContext.setJobDescription(label)
    try:
        with load_settings(warehouse.spark), scratch_scope(warehouse.spark):
            load(warehouse, years)
    except Exception as exc:
        log.error("failed to load %s", label)
        exc.add_note(f"while loading {label}")
        raise
    log.info("loaded %s in %.1f s", label, time.monotonic() - start_time)


def _validate_load_order(warehouse: Warehouse, flow: Flow, years: Years) -> None:
    for table in flow.needs:
        if not get_loaded_years(warehouse.table(table)).issuperset(years):
            raise LoadOrderError(f"{table} does not hold all of {years}")
        if warehouse.table(table).last_stamp.get("legacy") and not flow.legacy:
            raise LoadOrderError(f"{table} was loaded by the legacy rules")
    for table in flow.tables:
        runs = warehouse.table(table).stamps()
        if any(run.get("legacy", flow.legacy) != flow.legacy for run in runs):
            raise LoadOrderError(
                f"{table} was loaded by {'the regular' if flow.legacy else 'the legacy'} rules"
            )
        latest_year = max((run["last"] for run in runs), default=years.first - 1)
        if latest_year < years.first - 1 and not flow.any_order:
            raise LoadOrderError(
                f"{years.first - 1} has not finished: {table} is loaded through {latest_year}"
            )
        if latest_year > years.last and not flow.grows_only:
            raise LoadOrderError(
                f"{table} is loaded through {latest_year}, so a reload must reach that year too"
            )
