"""Joins on validity intervals. A version is valid from ``eff_dt`` through ``exp_dt``, inclusive.

A range join compares every row of a key with every version of that key. This is fine for yearly histories
(``join_valid_at``) but quadratic for the others, which use a sweep-line algorithm in time order instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annalake.functions.calendar import Years
from annalake.operators.combine import union_all
from annalake.operators.running import with_running_aggregates
from annalake.operators.skew import KeySkewProfile, detect_skewed_keys
from annalake.session import materialize

# Number of consecutive interval starts per block in the overlap join.
STARTS_PER_BLOCK = 64


def explode_to_year_ends(
    versions: DataFrame, years: Years, end: str | None = "exp_dt"
) -> DataFrame:
    """Emit one row per version and ``run_year`` if valid at that year's last second; ``end=None`` means no expiry."""
    first = f"greatest(year(eff_dt), {years.first})"
    last = (
        years.last
        if end is None
        else f"least(year({end} + INTERVAL 1 SECOND) - 1, {years.last})"
    )
    return versions.filter(f"{first} <= {last}").withColumn(
        "run_year", F.expr(f"explode(sequence({first}, {last}))")
    )


def join_valid_at(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], as_of: Column
) -> DataFrame:
    """Inner join to the versions valid at ``as_of``. Intended for histories with few versions per key."""
    history = versions.withColumnsRenamed({"eff_dt": "_from", "exp_dt": "_through"})
    return (
        rows.join(history, list(keys))
        .filter(as_of.between(F.col("_from"), F.col("_through")))
        .drop("_from", "_through")
    )


def join_as_of(
    rows: DataFrame, versions: DataFrame, keys: KeySkewProfile, timestamp_col: str
) -> DataFrame:
    """Left join each row to its key's version valid at ``timestamp_col``; unmatched rows get null attributes.

    The versions of a key must not overlap.
    """
    probes = rows.withColumns({"_at": F.col(timestamp_col), "_is_probe": F.lit(True)})
    starts = _starts(versions, keys.columns, "_version").withColumn(
        "_is_probe", F.lit(False)
    )
    filled_df = with_running_aggregates(
        union_all([probes, starts]), keys, ["_at", "_is_probe"], {"_version": F.max}
    )
    matched = filled_df.filter("_is_probe").withColumn(
        "_version", F.expr("if(_at <= _version.exp_dt, _version, NULL)")
    )
    return matched.select(*rows.columns, "_version.*")


def intersect_versions(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per overlapping pair of left and right versions of a key, valid for their intersection.

    Within each side, the versions of a key must not overlap. Every intersection begins at the start of one
    of its two versions, so it is enough to check the latest version from both sides at each start.
    """
    starts = union_all(
        [
            _starts(left, keys, "_left").withColumn("_side", F.lit(0)),
            _starts(right, keys, "_right").withColumn("_side", F.lit(1)),
        ]
    )
    filled_df = with_running_aggregates(
        starts, keys, ["_at", "_side"], {"_left": F.max, "_right": F.max}
    )
    return filled_df.filter("_at <= _left.exp_dt AND _at <= _right.exp_dt").selectExpr(
        *keys,
        *(f"_left.{column}" for column in _attribute_columns(left, keys)),
        *(f"_right.{column}" for column in _attribute_columns(right, keys)),
        "_at AS eff_dt",
        "least(_left.exp_dt, _right.exp_dt) AS exp_dt",
    )


def overlaps(versions: DataFrame, keys: Sequence[str], owner: str) -> DataFrame:
    """Find all unique pairs of versions with the same keys and overlapping validity intervals.

    The versions of one ``owner`` must not overlap. Returns the keys, the owners ``earlier`` and ``later``,
    and the overlap interval as ``eff_dt`` and ``exp_dt``.

    A sweep numbers the interval starts of each key and records the running count at each interval end. A
    version overlaps exactly the versions numbered between its own start and end, which a blocked equi-join
    retrieves. The cost therefore scales with the actual overlaps instead of quadratically in versions per key.
    """
    columns = [*keys, owner, "eff_dt", "exp_dt"]

    def number_intervals(skew_profile: KeySkewProfile, rows: DataFrame) -> DataFrame:
        bounds = rows.selectExpr(
            *columns,
            "stack(2, eff_dt, false, 1L, exp_dt, true, 0L) AS (_at, _is_end, _starts)",
        )
        start_counts = with_running_aggregates(
            bounds, skew_profile, ["_at", "_is_end", owner], {"_starts": F.sum}
        )
        return start_counts.groupBy(*columns).agg(
            F.expr("min(_starts) AS _number"), F.expr("max(_starts) AS _reach")
        )

    versions = materialize(versions)
    numbered = materialize(
        detect_skewed_keys(versions, keys).apart(number_intervals, versions)
    )
    earlier = numbered.filter("_reach > _number").selectExpr(
        *keys,
        f"explode(sequence((_number + 1) DIV {STARTS_PER_BLOCK}, _reach DIV {STARTS_PER_BLOCK})) AS _block",
        f"{owner} AS earlier",
        "exp_dt AS _through",
        "_number AS _after",
        "_reach",
    )
    later = numbered.selectExpr(
        *columns, f"_number DIV {STARTS_PER_BLOCK} AS _block", "_number"
    )
    return (
        earlier.join(later, [*keys, "_block"])
        .filter("_number > _after AND _number <= _reach")
        .selectExpr(
            *keys,
            "earlier",
            f"{owner} AS later",
            "eff_dt",
            "least(exp_dt, _through) AS exp_dt",
        )
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: str, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals (``first_at``, ``last_at``) that overlap or are at most ``max_gap`` apart.

    ``max_gap`` is an SQL interval such as ``30 MINUTES``; ``aggregates`` are computed per merged interval.
    A single task processes all intervals of a key, so pre-aggregate raw events to one interval per time bucket.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    is_new_span = F.expr(f"if(first_at <= _reach + INTERVAL {max_gap}, 0, 1)")
    return (
        spans.withColumn(
            "_reach",
            F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("_span", F.sum(is_new_span).over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            *aggregates,
        )
        .drop("_span")
    )


def _attribute_columns(versions: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        column
        for column in versions.columns
        if column not in (*keys, "eff_dt", "exp_dt")
    ]


def _starts(versions: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return a start event per version, packed in a struct with ``eff_dt`` first so ``max`` selects the latest."""
    struct_fields = ", ".join(["eff_dt", "exp_dt", *_attribute_columns(versions, keys)])
    return versions.selectExpr(
        *keys, "eff_dt AS _at", f"struct({struct_fields}) AS {name}"
    )
