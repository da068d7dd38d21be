"""DataFrame transforms that reproduce the load rules of a hand-written SQL warehouse, including its defects.

The legacy warehouse differs from the standard loads as follows:

* It loads flagged duplicates into the vault, and inserts a separate row for each delivery of a new key.
* It reinserts a subscriber's open tombstones every year the subscriber is absent, doubling their count.
* Its event histories end at 2999-12-30 23:59:59, one second before the sentinel it matches when closing a
  version. As a result they are never closed, and all later years are rejected as overlapping.
* Its updates do not filter for open rows, so they repeatedly overwrite the end dates of closed rows.
* It never reopens a link whose key pair is already stored.

Each rule accepts observations for any number of years and returns the same result as one run per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annalake.functions.calendar import (
    OPEN_END,
    OPEN_YEAR,
    Years,
    open_end,
    year_end,
    year_start,
)
from annalake.operators.combine import null_safe_join, union_all, null_safe_anti_join
from annalake.operators.skew import KeySkewProfile, detect_skewed_keys
from annalake.operators.versions import build_event_versions, drop_transient_versions
from annalake.vault.model import LoadStrategy, VaultTable
from annalake.vault.staging import content_columns, with_effective_date


def duplicate_tombstones(versions_df: DataFrame, last_year: int) -> DataFrame:
    """Add 1, 2, 4, ... duplicates of each tombstone for successive years of absence, through ``last_year``."""
    extra_years = f"if(del_ind = 1, least(year(exp_dt), {last_year}) - year(eff_dt), 0)"
    return (
        versions_df.withColumn("_age", F.expr(f"explode(sequence(0, {extra_years}))"))
        .withColumn(
            "_copy",
            F.expr("explode(array_repeat(0, if(_age = 0, 1, shiftleft(1, _age - 1))))"),
        )
        .withColumn("eff_dt", year_start("year(eff_dt) + _age"))
        .drop("_age", "_copy")
    )


def first_batch_for_new_keys(
    df: DataFrame, keys: KeySkewProfile, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return all rows from the earliest run year of each key that is not in ``existing_df``."""

    def filter_by_window(unskewed_df: DataFrame) -> DataFrame:
        first_year = F.min("run_year").over(Window.partitionBy(*keys.columns))
        return (
            unskewed_df.withColumn("_first_year", first_year)
            .filter("run_year = _first_year")
            .drop("_first_year")
        )

    def filter_by_join(skewed_df: DataFrame) -> DataFrame:
        first_years_df = skewed_df.groupBy(*keys.columns).agg(
            F.expr("min(run_year) AS run_year")
        )
        return null_safe_join(
            skewed_df, first_years_df, [*keys.columns, "run_year"], "left_semi"
        )

    # Deduplicate first: stored keys have one row per delivery, and skew on this side of the join cannot be mitigated.
    stored_keys_df = (
        None if existing_df is None else existing_df.select(*keys.columns).distinct()
    )
    return null_safe_anti_join(
        keys.split(df, small=filter_by_window, large=filter_by_join),
        stored_keys_df,
        keys.columns,
    )


def get_appendable_versions(
    table: VaultTable, staged_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the event history versions to append: those that start no earlier than any stored end date of their key.

    A key's first batch already extends to the legacy end-date sentinel, so later batches can be skipped.
    """
    keys = detect_skewed_keys(staged_df, table.identity)
    events_df = (
        first_batch_for_new_keys(staged_df, keys) if table.keys_recur else staged_df
    )
    versions_df = drop_transient_versions(
        build_event_versions(events_df, keys, table.tracked, table.ties)
    )
    capped_df = versions_df.withColumn(
        "exp_dt", F.expr(f"least(exp_dt, {OPEN_END} - INTERVAL 1 SECOND)")
    )
    if existing_df is None:
        return capped_df
    end_dates_df = existing_df.groupBy(*table.identity).agg(
        F.expr("max(exp_dt) AS _stored_end")
    )
    joined_df = null_safe_join(capped_df, end_dates_df, table.identity, "left")
    return joined_df.filter("_stored_end IS NULL OR _stored_end <= eff_dt").drop(
        "_stored_end"
    )


def merge_yearly_history(
    table: VaultTable,
    staged_df: DataFrame,
    years: Years,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return the existing and new rows of a yearly satellite or link after loading ``years``, with updated end dates.

    ``staged_df`` must include ``since``, the year each observation takes effect. Each run closes every row
    of a key that conflicts with its batch, so the last such run determines the end date. ``end_year`` records
    the first such run, which identifies the rows open at any given run, and ``closed_in`` lists all such runs
    within ``years``. A null partner key is treated as a regular value.
    """
    states_df = _collect_yearly_states(table, staged_df, years)
    if table.partners:
        new_df = first_batch_for_new_keys(
            staged_df,
            detect_skewed_keys(staged_df, table.business_columns),
            existing_df,
        )
    else:
        new_df = _rows_without_open_version(
            table, staged_df.distinct(), states_df, years, existing_df
        )
    new_df = with_effective_date(table, new_df).withColumns(
        {"exp_dt": open_end(), "end_year": F.lit(OPEN_YEAR)}
    )
    columns = [*content_columns(table), "exp_dt", "end_year"]
    history_df = union_all(
        df.select(*columns) for df in (existing_df, new_df) if df is not None
    )

    # A key that is absent from a year has a null map entry; only snapshot tables treat that as a change.
    closes_missing = table.rule is LoadStrategy.SNAPSHOT
    has_changed = f"if(_claims[year] IS NULL, {closes_missing}, _claims[year].state IS DISTINCT FROM _state)"
    closing_years = f"filter(sequence({years.first}, {years.last}), year -> year > year(eff_dt) AND {has_changed})"
    if existing_df is None and not closes_missing:
        # Most keys occur in only one year, so their rows are never closed and need no state lookup.
        states_df = states_df.filter("_recurs")
    last_end_date = year_end(
        "coalesce(_claims[array_max(_closings)].since, array_max(_closings)) - 1"
    )
    return (
        null_safe_join(history_df, states_df, table.identity, "left")
        .withColumn("_state", _state(table))
        .withColumn(
            "_closings",
            F.expr(
                f"if({closes_missing} OR _claims IS NOT NULL, {closing_years}, NULL)"
            ),
        )
        .withColumn("exp_dt", F.coalesce(last_end_date, "exp_dt"))
        .withColumn("end_year", F.expr("least(end_year, array_min(_closings))"))
        .selectExpr(*columns, "coalesce(_closings, array()) AS closed_in")
    )


def _state(table: VaultTable) -> Column:
    """Hash the tracked columns for change detection. Hashes are only compared within a single key."""
    return F.xxhash64(*table.tracked, *map(F.isnull, table.tracked))


def _collect_yearly_states(
    table: VaultTable, staged_df: DataFrame, years: Years
) -> DataFrame:
    """For each key, map the years it appears in to its ``state`` hash, which is null if a year's rows conflict."""

    def build_map_entry(year: int) -> str:
        state, since = (
            f"if(run_year = {year}, {column}, NULL)" for column in ("_state", "since")
        )
        unique_state = f"if(min({state}) = max({state}), min({state}), NULL)"
        return f"{year}, if(min({since}) IS NULL, NULL, struct({unique_state} AS state, min({since}) AS since))"

    aggs = [
        f"map({', '.join(map(build_map_entry, years))}) AS _claims",
        "min(run_year) < max(run_year) AS _recurs",
    ]
    return (
        staged_df.withColumn("_state", _state(table))
        .groupBy(*table.identity)
        .agg(*map(F.expr, aggs))
    )


def _rows_without_open_version(
    table: VaultTable,
    staged_df: DataFrame,
    states_df: DataFrame,
    years: Years,
    existing_df: DataFrame | None,
) -> DataFrame:
    """Return the observations whose key has no open row left after that year's updates.

    After loading a year that contains a key, exactly that year's states are open. An open row therefore survives
    the next year containing the key only if all of the key's rows in that year share one of those states.
    """
    join_keys = [*table.identity, "_state"]
    staged_df = staged_df.withColumn("_state", _state(table))
    occurrences_df = staged_df.select(*join_keys, "run_year")
    if existing_df is not None:
        open_df = existing_df.filter(f"end_year >= {years.first}").withColumn(
            "_state", _state(table)
        )
        occurrences_df = occurrences_df.union(
            open_df.select(*join_keys, F.lit(years.first - 1))
        )
    state_years_df = occurrences_df.groupBy(*join_keys).agg(
        F.expr("collect_set(run_year) AS _held_in")
    )

    earlier_years = "filter(map_keys(_claims), year -> year < run_year AND _claims[year] IS NOT NULL)"
    last_seen_year = f"coalesce(array_max({earlier_years}), {years.first - 1})"
    previous_year = (
        "run_year - 1" if table.rule is LoadStrategy.SNAPSHOT else last_seen_year
    )
    candidates_df = null_safe_join(
        null_safe_join(staged_df, state_years_df, join_keys), states_df, table.identity
    )
    return candidates_df.filter(
        f"_claims[run_year].state IS NULL OR NOT array_contains(_held_in, {previous_year})"
    )
