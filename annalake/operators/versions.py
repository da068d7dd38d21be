"""Build SCD Type 2 versions from observations of a key over time.

A version is a maximal run of consecutive observations whose ``tracked`` columns are null-safe equal.
It keeps all columns of the run's first observation, is valid from ``eff_dt`` through ``exp_dt``, and expires
one second before the next run starts.

To extend a stored history incrementally, pass its open versions along with the new observations. They sort
first, so they either remain open or are closed by a change.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from annalake.functions.calendar import Years, end_before_next_version, year_start
from annalake.operators.combine import null_safe_join, union_all
from annalake.operators.skew import (
    KeySkewProfile,
    split_keys_into_ranges,
    detect_skewed_keys,
)
from annalake.session import materialize


def drop_transient_versions(versions: DataFrame) -> DataFrame:
    """Drop versions that were superseded within a second, leaving adjacent versions unchanged."""
    return versions.filter("eff_dt < exp_dt")


def sparse_versions(
    observations: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order: Sequence[Column | str] = ("eff_dt",),
) -> DataFrame:
    """Build versions for keys known not to be skewed, such as those observed once a year."""
    window = Window.partitionBy(*keys).orderBy(*order)
    changes = observations.withColumn(
        "_continues", _equals_previous(tracked, window)
    ).filter("NOT _continues")
    versions = changes.withColumn("_next", F.lead("eff_dt").over(window))
    return versions.withColumn("exp_dt", end_before_next_version("_next")).drop(
        "_continues", "_next"
    )


def build_event_versions(
    observations: DataFrame,
    keys: KeySkewProfile,
    tracked: Sequence[str],
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """Build versions for keys with any number of observations, including duplicates.

    Observations are ordered by ``eff_dt``, then by the tiebreakers ``ties`` (default: ``tracked``), nulls last.
    """
    order = [F.asc_nulls_last(column) for column in ("eff_dt", *(ties or tracked))]
    return keys.split(
        observations,
        small=lambda df: sparse_versions(df, keys.columns, tracked, order),
        large=lambda df: _build_skewed_key_versions(df, keys.columns, tracked, order),
    )


def _build_skewed_key_versions(
    observations: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Build versions for skewed keys by range-partitioning their observations.

    Changes are detected within each range first, which resolves all but its first and last run. Only those
    two are compared across the key's ranges: the first may continue a run from the previous range, and the
    last gets its expiry from the next change.
    """
    range_window = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    local_runs = (
        split_keys_into_ranges(observations, keys, order)
        .withColumn("_continues", _equals_previous(tracked, range_window))
        .withColumn("_is_first", F.row_number().over(range_window) == 1)
        .filter("NOT _continues")
        .withColumn("_next", F.lead("eff_dt").over(range_window))
    )
    interior_range_id = F.expr("if(_is_first OR _next IS NULL, NULL, _stretch)")
    boundary_window = Window.partitionBy(*keys, "_inner_stretch").orderBy(
        "_stretch", *order
    )
    next_change = F.lead(F.expr("if(_continues, _next, eff_dt)")).over(boundary_window)
    return (
        local_runs.withColumn("_inner_stretch", interior_range_id)
        .withColumn(
            "_continues",
            F.col("_is_first") & _equals_previous(tracked, boundary_window),
        )
        .filter("NOT _continues OR _next IS NOT NULL")
        .withColumn("_next", F.coalesce("_next", next_change))
        .filter("NOT _continues")
        .select(*observations.columns, end_before_next_version("_next").alias("exp_dt"))
    )


def build_snapshot_versions(
    snapshots: DataFrame,
    open_versions: DataFrame | None,
    keys: Sequence[str],
    tracked: Sequence[str],
    years: Years,
) -> DataFrame:
    """Build versions from full yearly snapshots, treating a missing key as a delete.

    ``snapshots`` has one row per key and ``run_year``; ``open_versions`` holds the versions open before the
    first of ``years``. Versions start on 1 January. A key that disappears gets one tombstone: a copy of
    its last version with ``del_ind`` 1 instead of 0.
    """
    payload_cols = [
        column for column in snapshots.columns if column not in (*keys, "run_year")
    ]
    snapshot_rows = snapshots.withColumns(
        {"eff_dt": year_start("run_year"), "del_ind": F.lit(0)}
    )
    prior_rows = (
        None
        if open_versions is None
        else open_versions.withColumn("run_year", F.lit(years.first - 1))
    )
    year_window = Window.partitionBy(*keys).orderBy("run_year")
    unbounded_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = (
        union_all([snapshot_rows, prior_rows])
        .withColumns(
            {
                "_unchanged": _equals_previous([*tracked, "del_ind"], year_window),
                "_year_before": F.lag("run_year").over(year_window),
                "_final_year": F.max("run_year").over(unbounded_window),
            }
        )
        .filter("NOT (_unchanged AND _year_before = run_year - 1)")
        .withColumns(
            {
                "_listed_through": F.coalesce(
                    F.lead("_year_before").over(year_window), "_final_year"
                ),
                "_next_year": F.lead("run_year").over(year_window),
            }
        )
    )
    is_deleted = F.expr(
        f"del_ind = 0 AND _listed_through + 1 < coalesce(_next_year, {years.last + 1})"
    )
    end_dates = {
        "_gone": F.when(is_deleted, year_start("_listed_through + 1")),
        "_next": year_start("_next_year"),
    }
    version_and_tombstone = (
        "stack(2, eff_dt, coalesce(_gone, _next), del_ind, _gone, _next, 1)"
    )
    return (
        runs.withColumns(end_dates)
        .selectExpr(
            *keys,
            *payload_cols,
            f"{version_and_tombstone} AS (eff_dt, _until, del_ind)",
        )
        .filter("eff_dt IS NOT NULL")
        .select(
            *keys,
            *payload_cols,
            "eff_dt",
            end_before_next_version("_until").alias("exp_dt"),
            "del_ind",
        )
    )


def compute_late_arrival_changes(
    history: DataFrame,
    observations: DataFrame,
    late_arrivals: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Compute how late-arriving observations change the non-transient versions stored in ``history``.

    ``observations`` must include ``late_arrivals``. Only affected keys are replayed, starting one second before
    their earliest late observation: a run that starts earlier and extends to that observation is long enough to
    be a stored version. Older observations, and versions that expired before then, can therefore be omitted.

    Returns the keys, tracked columns and ``eff_dt`` of each changed version, with ``old_exp_dt`` (null for
    inserted versions) and ``new_exp_dt`` (null for deleted versions).
    """
    cutoffs = materialize(
        late_arrivals.groupBy(*keys).agg(
            F.expr("min(eff_dt) - INTERVAL 1 SECOND AS _since")
        )
    )
    columns = [*keys, *tracked, "eff_dt"]
    old = materialize(
        null_safe_join(history.select(*columns, "exp_dt"), cutoffs, keys).filter(
            "exp_dt >= _since"
        )
    )
    replayed = null_safe_join(observations, cutoffs, keys).filter("eff_dt >= _since")
    timeline = materialize(
        replayed.select(*columns).union(old.filter("eff_dt < _since").select(*columns))
    )
    new = drop_transient_versions(
        build_event_versions(timeline, detect_skewed_keys(timeline, keys), tracked)
    )
    return (
        union_all(
            [
                old.selectExpr(*columns, "exp_dt AS old_exp_dt"),
                new.selectExpr(*columns, "exp_dt AS new_exp_dt"),
            ]
        )
        .groupBy(*columns)
        .agg(
            F.expr("max(old_exp_dt) AS old_exp_dt"),
            F.expr("max(new_exp_dt) AS new_exp_dt"),
        )
        .filter("old_exp_dt IS DISTINCT FROM new_exp_dt")
    )


def _equals_previous(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return whether ``columns`` are null-safe equal to those of the previous row in ``window``.

    Columns are compared individually because a struct would add a second copy of them to the shuffle.
    """
    comparisons = (
        F.lag(column).over(window).eqNullSafe(F.col(column)) for column in columns
    )
    return reduce(and_, comparisons, F.row_number().over(window) > 1)
