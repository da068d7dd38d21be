"""Compare the operators with brute-force results on skewed random data (one key has at least a third of the rows)."""

import random
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from annalake.functions.calendar import Years
from annalake.operators import skew
from annalake.operators.duplicates import first_per_key, flag_duplicates
from annalake.operators.running import with_running_aggregates
from annalake.operators.skew import split_keys_into_ranges, detect_skewed_keys
from annalake.operators.temporal import (
    join_as_of,
    intersect_versions,
    merge_spans,
    overlaps,
)
from annalake.operators.versions import (
    build_event_versions,
    drop_transient_versions,
    build_snapshot_versions,
    compute_late_arrival_changes,
)
from tests.support.compare import assert_rows_equal
from tests.support.feeds import at

OPEN_END_DATE = at("2999-12-31")
SECOND = timedelta(seconds=1)
OBSERVATION_SCHEMA = "key string, value int, eff_dt timestamp_ntz"
VERSION_SCHEMA = f"{OBSERVATION_SCHEMA}, exp_dt timestamp_ntz"


def generate_random_observations(seed, count=300):
    """Generate skewed observations whose timestamps include sub-second bursts, busy hours and long gaps."""
    rng = random.Random(seed)
    keys = ["hot"] * 8 + [None, *"abcdefghij"]

    def random_timestamp():
        hours = rng.choice([0, 1, 2, 3, 50, 9000])
        seconds = rng.choice([0, 0.5, 1, 2, 60, 900, 1800, 3599.5])
        return at("2014-01-01") + timedelta(hours=hours, seconds=seconds)

    return [
        (rng.choice(keys), rng.choice([1, 1, 1, 1, 2, None]), random_timestamp())
        for _ in range(count)
    ]


def brute_force_versions(observations):
    versions = []
    for key in {row[0] for row in observations}:
        ordered = sorted(
            (row for row in observations if row[0] == key),
            key=lambda row: (row[2], row[1] or 99),
        )
        starts = [next(group) for _, group in groupby(ordered, key=lambda row: row[1])]
        ends = [*(start[2] - SECOND for start in starts[1:]), OPEN_END_DATE]
        versions += [
            (*start, end) for start, end in zip(starts, ends) if start[2] < end
        ]
    return versions


def test_detects_skewed_keys_and_caps_key_list(spark, monkeypatch):
    df = spark.createDataFrame(
        [("hot",)] * 40 + [(None,)] * 25 + [("cold",)] * 24, "key string"
    )
    assert_rows_equal(
        df.filter(detect_skewed_keys(df, ["key"]).is_large).distinct(),
        [("hot",), (None,)],
    )
    assert detect_skewed_keys(df.filter("key = 'cold'"), ["key"]).is_large is None
    monkeypatch.setattr(skew, "MOST_LISTED_KEYS", 1)
    assert df.filter(detect_skewed_keys(df, ["key"]).is_large).count() == df.count()


def test_default_skew_threshold_is_relative_to_average_task_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "LARGE_KEY_ROWS", "spark.annalake.unset")
    monkeypatch.setattr(skew, "LEAST_LARGE_KEY_ROWS", 10)
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id % 100) AS key")
    assert detect_skewed_keys(df, ["key"]).is_large is None
    monkeypatch.setattr(skew, "ONE_TASK_BYTES", 1000)
    assert_rows_equal(
        df.filter(detect_skewed_keys(df, ["key"]).is_large).distinct(), [(-1,)]
    )
    assert detect_skewed_keys(df.filter("key >= 0"), ["key"]).is_large is None
    assert (
        df.filter(detect_skewed_keys(df.filter("key < 0"), ["key"]).is_large).count()
        == 1000
    )


def test_hot_key_with_tied_timestamps_is_split_into_ordered_ranges(
    spark, many_partitions
):
    hot_key_df = spark.range(0, 800, numPartitions=8).selectExpr(
        "'hot' AS key", "if(id % 10 = 0, id, 0) AS moment"
    )
    by_range = split_keys_into_ranges(hot_key_df, ["key"], ["moment"]).groupBy(
        "_stretch"
    )
    range_stats = sorted(
        by_range.agg(F.min("moment"), F.max("moment"), F.count("*")).collect()
    )
    assert all(row_count <= 200 for *_, row_count in range_stats)
    assert all(earlier[2] <= later[1] for earlier, later in pairwise(range_stats))


def test_deduplication_keeps_exactly_one_row_per_key(spark, any_split):
    observations = generate_random_observations(1)
    df = spark.createDataFrame(observations, OBSERVATION_SCHEMA)
    order_by = [F.desc_nulls_first("value"), F.desc("eff_dt")]
    expected, seen = [], set()
    for row in sorted(
        observations, key=lambda row: (row[1] or 99, row[2]), reverse=True
    ):
        expected.append((*row, int(row[0] in seen)))
        seen.add(row[0])
    assert_rows_equal(flag_duplicates(df, ["key"], order_by), expected)
    assert_rows_equal(
        first_per_key(df, ["key"], order_by),
        [row[:3] for row in expected if row[3] == 0],
    )


@pytest.mark.parametrize("seed, count", [(1, 60), (2, 150), (3, 500)])
def test_event_versions_match_brute_force(spark, any_split, seed, count):
    observations = generate_random_observations(seed, count)
    df = spark.createDataFrame(observations, OBSERVATION_SCHEMA)
    versions_df = build_event_versions(df, detect_skewed_keys(df, ["key"]), ["value"])
    assert_rows_equal(
        drop_transient_versions(versions_df), brute_force_versions(observations)
    )


def test_dropping_transient_version_leaves_gap_without_merging_adjacent_versions(
    spark, any_split
):
    start = at("2014-01-01T00:59:00")
    observations = [
        ("k", 1, start),
        ("k", 2, start + 60 * SECOND),
        ("k", 1, start + 61 * SECOND),
    ]
    df = spark.createDataFrame(observations, OBSERVATION_SCHEMA)
    versions_df = drop_transient_versions(
        build_event_versions(df, detect_skewed_keys(df, ["key"]), ["value"])
    )
    assert_rows_equal(
        versions_df,
        [
            ("k", 1, start, start + 59 * SECOND),
            ("k", 1, start + 61 * SECOND, OPEN_END_DATE),
        ],
    )


@pytest.mark.parametrize("seed, late", [(4, 3), (5, 12), (6, 100)])
def test_late_arrival_changes_match_diff_against_full_rebuild(
    spark, many_partitions, seed, late
):
    observations = generate_random_observations(seed, 160)
    old, new = (
        {row[:3]: row[3] for row in brute_force_versions(rows)}
        for rows in (observations[late:], observations)
    )
    changes_df = compute_late_arrival_changes(
        spark.createDataFrame(
            brute_force_versions(observations[late:]), VERSION_SCHEMA
        ),
        spark.createDataFrame(observations, OBSERVATION_SCHEMA),
        spark.createDataFrame(observations[:late], OBSERVATION_SCHEMA),
        ["key"],
        ["value"],
    )
    assert_rows_equal(
        changes_df,
        [(*v, old.get(v), new.get(v)) for v in old | new if old.get(v) != new.get(v)],
    )


def test_snapshot_versions_handle_unchanged_updated_deleted_and_reinserted_keys(spark):
    reinserted = [
        (1, "x", "first", 2013),
        (1, "x", "second", 2014),
        (1, "x", "back", 2017),
    ]
    updated = [(2, "x", "a", 2016), (2, None, "b", 2017)]
    snapshots_df = spark.createDataFrame(
        reinserted + updated, "key int, state string, note string, run_year int"
    )
    assert_rows_equal(
        build_snapshot_versions(
            snapshots_df, None, ["key"], ["state"], Years(2013, 2017)
        ),
        [
            (1, "x", "first", at("2013-01-01"), at("2014-12-31T23:59:59"), 0),
            (1, "x", "first", at("2015-01-01"), at("2016-12-31T23:59:59"), 1),
            (1, "x", "back", at("2017-01-01"), OPEN_END_DATE, 0),
            (2, "x", "a", at("2016-01-01"), at("2016-12-31T23:59:59"), 0),
            (2, None, "b", at("2017-01-01"), OPEN_END_DATE, 0),
        ],
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(spark, any_split, include_current):
    numbered_rows = [
        (key, step, value, value)
        for step, (key, value, _) in enumerate(generate_random_observations(7))
    ]
    df = spark.createDataFrame(
        numbered_rows, "key string, step int, total int, peak int"
    )
    window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    aggregates = {"total": F.sum, "peak": F.max}
    assert_rows_equal(
        with_running_aggregates(df, ["key"], ["step"], aggregates, include_current),
        df.withColumns(
            {
                column: aggregate(column).over(window)
                for column, aggregate in aggregates.items()
            }
        ),
    )


def test_as_of_join_preserves_all_rows_and_returns_null_in_gaps(spark, any_split):
    versions = [
        version
        for version in brute_force_versions(generate_random_observations(8))
        if version[0]
    ]
    probes = [(key, ts) for key, _, ts in generate_random_observations(9)]
    probes += [(key, end) for key, _, _, end in versions] + [
        ("hot", None),
        ("hot", at("1970-01-01")),
    ]
    df = spark.createDataFrame(probes, "key string, moment timestamp_ntz")
    joined_df = join_as_of(
        df,
        spark.createDataFrame(versions, VERSION_SCHEMA),
        detect_skewed_keys(df, ["key"]),
        "moment",
    )

    def find_version(key, ts):
        return next(
            (v[1:] for v in versions if v[0] == key and ts and v[2] <= ts <= v[3]),
            (None,) * 3,
        )

    assert_rows_equal(
        joined_df.select("key", "moment", "value", "eff_dt", "exp_dt"),
        [(*p, *find_version(*p)) for p in probes],
    )


def test_intersect_versions_matches_brute_force(spark, any_split):
    left = brute_force_versions(generate_random_observations(10))
    right = brute_force_versions(generate_random_observations(11))
    intersection_df = intersect_versions(
        spark.createDataFrame(left, VERSION_SCHEMA),
        spark.createDataFrame(right, VERSION_SCHEMA).withColumnRenamed(
            "value", "other"
        ),
        ["key"],
    )
    pairs = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a in left
        for b in right
        if a[0] == b[0]
    ]
    assert_rows_equal(intersection_df, [pair for pair in pairs if pair[3] <= pair[4]])


def test_finds_overlaps_across_multiple_blocks(spark, any_split):
    histories = [
        (seed, brute_force_versions(generate_random_observations(seed)))
        for seed in (12, 13, 14)
    ]
    versions = [
        (f"{v[0]}{seed}", *v[1:])
        for seed, history in histories
        for v in history
        if v[1]
    ]
    overlaps_df = overlaps(
        spark.createDataFrame(versions, VERSION_SCHEMA), ["value"], owner="key"
    )
    sorted_versions = sorted(versions, key=lambda version: (version[2], version[0]))
    pairs = [
        (a, b)
        for a, b in combinations(sorted_versions, 2)
        if a[1] == b[1] and b[2] <= a[3]
    ]
    assert_rows_equal(
        overlaps_df, [(a[1], a[0], b[0], b[2], min(a[3], b[3])) for a, b in pairs]
    )


def test_merges_nested_spans_and_spans_within_max_gap(spark):
    def make_spans(*minute_ranges):
        return [
            ("k", *(at("2014-01-01") + timedelta(minutes=minute) for minute in span))
            for span in minute_ranges
        ]

    input_spans = make_spans((0, 100), (10, 20), (130, 130), (160.001, 170))
    df = spark.createDataFrame(
        input_spans, "key string, first_at timestamp_ntz, last_at timestamp_ntz"
    )
    assert_rows_equal(
        merge_spans(df, ["key"], "30 MINUTES"), make_spans((0, 130), (160.001, 170))
    )
