"""Shared fragments for the ``sql`` modules, which define each job's expected result in DuckDB SQL.

The reference queries cover 2013 to 2017 and read each feed from a table of the same name. They are not
designed to scale: they are the specification that the Spark jobs are tested against.
"""

from __future__ import annotations

OPEN_END = "TIMESTAMP '2999-12-31 00:00:00'"
RUN_YEARS = "SELECT range::INT AS run_year FROM range(2013, 2018)"
VALID_PERIOD = "regexp_full_match(billing_period, '[0-9]{4}-?[0-9]{2}')"
PERIOD_MONTH = f"CASE WHEN {VALID_PERIOD} THEN TRY_CAST(replace(billing_period, '-', '') AS INT) END"


def year_start(year: str = "run_year") -> str:
    return f"make_timestamp({year}, 1, 1, 0, 0, 0)"


def year_end(year: str = "run_year") -> str:
    return f"make_timestamp({year}, 12, 31, 23, 59, 59)"


def digest(*columns: str) -> str:
    parts = ", ".join(
        f"coalesce(length({column}::VARCHAR) || ':' || {column}::VARCHAR, '~')"
        for column in columns
    )
    return f"md5(concat_ws('|', {parts}))"


def scd2_history_sql(
    source_sql: str,
    keys: str,
    values: str,
    order: str = "eff_dt",
    open_end: str = OPEN_END,
) -> str:
    """Build an SCD Type 2 query with one version per change in ``values``, keeping those with ``eff_dt < exp_dt``."""
    window = f"(PARTITION BY {keys} ORDER BY {order})"
    return f"""
        WITH starts AS (
            SELECT * FROM ({source_sql})
            QUALIFY lag(struct_pack({values})) OVER {window} IS DISTINCT FROM struct_pack({values})
        ),
        runs AS (SELECT *, coalesce(lead(eff_dt) OVER {window} - INTERVAL 1 SECOND, {open_end}) AS exp_dt FROM starts)
        SELECT * FROM runs WHERE eff_dt < exp_dt"""


def consecutive_years_sql(snapshots_sql: str, columns: str) -> str:
    """Build a gaps-and-islands query with one row per distinct ``columns`` and range of consecutive years."""
    return f"""
        SELECT {columns}, min(run_year) AS first_year, {year_start("min(run_year)")} AS eff_dt,
               CASE WHEN max(run_year) = 2017 THEN {OPEN_END} ELSE {year_end("max(run_year)")} END AS exp_dt
        FROM (
            SELECT *, run_year - dense_rank() OVER (PARTITION BY {columns} ORDER BY run_year) AS streak
            FROM ({snapshots_sql})
        )
        GROUP BY {columns}, streak"""
