"""Helpers for comparing DataFrames with each other and with reference SQL results."""

from __future__ import annotations

import importlib.util
from collections import Counter
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from annalake.catalog import JOBS
from annalake.session import run_concurrently
from annalake.sources.feeds import FEEDS
from annalake.sources.tables import Warehouse


def get_job_sql(job_name: str) -> str | None:
    """Return the job's reference query from its package's ``sql`` module, or None if it has none."""
    package = JOBS[job_name].__module__.rpartition(".")[0]
    if importlib.util.find_spec(f"{package}.sql") is None:
        return None
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


def connect_duckdb(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each feed in the source directory."""
    connection = duckdb.connect()
    for feed in FEEDS:
        path = Path(source, f"{feed.table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {feed.table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    label: str = "",
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts, expected_counts = (
        Counter(map(tuple, data.collect() if isinstance(data, DataFrame) else data))
        for data in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{label} surplus: {unexpected[:3]}; missing: {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, query: str, source: str | Path) -> None:
    expected = connect_duckdb(source).sql(query)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_table_files(warehouse: Warehouse, pattern: str = "*") -> set[str]:
    """Return the data and commit file paths of tables matching ``pattern``, relative to the warehouse root."""
    root = Path(warehouse.root.url)
    paths = [
        *root.glob(f"{pattern}/write=*/**/*.parquet"),
        *root.glob(f"{pattern}/_commits/*.json"),
    ]
    return {str(path.relative_to(root)) for path in paths}


def count_last_written_rows(warehouse: Warehouse, table: str) -> int:
    """Count the rows, including change records, in the files of the table's latest write."""
    table_dir = Path(warehouse.root.url, table)
    latest_version = len(list(table_dir.glob("_commits/*.json")))
    return sum(
        pq.read_metadata(path).num_rows
        for path in table_dir.glob(f"write={latest_version}-*/**/*.parquet")
    )


def assert_tables_equal(
    actual: Warehouse, expected: Warehouse, table_names: Iterable[str] | None = None
) -> None:
    """Assert that the tables in both warehouses match, ignoring ``load_dttm`` in data mart tables."""

    def assert_table_equal(name: str) -> None:
        ignored_column = "load_dttm" if name.startswith("dm_") else ""
        assert_rows_equal(
            actual.read(name).drop(ignored_column),
            expected.read(name).drop(ignored_column),
            name,
        )

    if table_names is None:
        table_names = expected.table_names()
        assert actual.table_names() == table_names
    run_concurrently(
        actual.spark, [partial(assert_table_equal, name) for name in table_names]
    )
