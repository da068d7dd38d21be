"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from annalake.analytics import estimates
from annalake.ods.sql import TRAFFIC_BATCHES, build_batches_sql
from annalake.sources.feeds import BILLING, PAYMENT, TRAFFIC
from tests.support.compare import connect_duckdb


@pytest.fixture(params=["awkward", "empty", "large"])
def source(request, test_data):
    return (
        str(test_data / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_active_counts_are_within_five_percent(spark, source):
    exact = connect_duckdb(source).sql(
        f"""SELECT span, count(*), count(DISTINCT user_id), count(DISTINCT device_id), count(DISTINCT device_ip_addr)
            FROM (SELECT *, unnest([strftime(timestamp_src, '%Y-%m'), run_year::VARCHAR, 'all']) AS span
                  FROM ({TRAFFIC_BATCHES}))
            GROUP BY span"""
    )
    estimated = estimates.approx_active_counts(spark, source).collect()
    for actual, expected in zip(
        sorted(estimated), sorted(exact.fetchall()), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_delay_quantiles_are_within_rank_error_tolerance(spark, source):
    exact_delays = {}
    for feed in (PAYMENT, BILLING, TRAFFIC):
        delay_expr = (
            f"floor(date_diff('microsecond', {feed.time}, load_dttm) / 1e6)::BIGINT"
        )
        query = f"SELECT src_name, run_year, list({delay_expr}) FROM ({build_batches_sql(feed.table, feed.time)}) GROUP BY ALL"
        exact_delays |= {
            (feed.name, *row[:2]): sorted(row[2])
            for row in connect_duckdb(source).sql(query).fetchall()
        }
    estimated = estimates.approx_delivery_delay(spark, source).collect()
    assert {row[:3]: row.row_count for row in estimated} == {
        group: len(delays) for group, delays in exact_delays.items()
    }
    for row in estimated:
        delays = exact_delays[row[:3]]
        for column, quantile in estimates.DELAY_QUANTILES.items():
            assert row[column] in delays
            assert (
                bisect_left(delays, row[column]) <= (quantile + 0.002) * len(delays) + 1
            )
            assert (
                bisect_right(delays, row[column])
                >= (quantile - 0.002) * len(delays) - 1
            )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, source):
    connection = connect_duckdb(source)
    batch_sizes = dict(
        connection.sql(
            f"SELECT run_year, count(*) FROM ({TRAFFIC_BATCHES}) GROUP BY ALL"
        ).fetchall()
    )
    exact_counts = {}
    for key_type, column in estimates.USAGE_KEYS.items():
        query = f"SELECT run_year, {column}::VARCHAR, count(*) FROM ({TRAFFIC_BATCHES}) GROUP BY ALL"
        exact_counts |= {
            (year, key_type, key): count
            for year, key, count in connection.sql(query).fetchall()
            if key is not None
        }
    heavy_hitters = estimates.approx_heavy_keys(spark, source).collect()
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * batch_sizes[key[0]]
    } <= {row[:3] for row in heavy_hitters}
    for row in heavy_hitters:
        assert row.batch_rows == batch_sizes[row.run_year]
        assert (
            exact_counts[row[:3]]
            >= 0.005 * row.batch_rows
            >= abs(row.est_rows - exact_counts[row[:3]])
        )
