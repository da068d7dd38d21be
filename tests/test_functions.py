from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from annalake.functions.calendar import Years, to_ordinal_seconds, seconds_between
from annalake.functions.keys import digest
from annalake.functions.periods import intended_month, period_month, period_year
from annalake.functions.units import bytes_to_gib, to_thousands
from tests.support.compare import assert_rows_equal
from tests.support.feeds import at


def test_years_split_into_consecutive_ranges():
    assert Years(2013, 2017).split(2) == [
        Years(2013, 2014),
        Years(2015, 2016),
        Years(2017, 2017),
    ]


@pytest.mark.parametrize("first, last", [(2015, 2014), (13, 17), (2013, 2999)])
def test_years_reject_invalid_ranges(first, last):
    with pytest.raises(ValueError):
        Years(first, last)


def test_batch_ends_at_last_whole_second_of_year(spark):
    expected = [
        (at("2012-12-31T23:59:59.999999"), False),
        (at("2013-01-01T00:00:00"), True),
        (at("2013-12-31T23:59:59"), True),
        (at("2013-12-31T23:59:59.000001"), False),
        (at("2014-01-01T00:00:00"), True),
        (at("2015-01-01T00:00:00"), False),
        (None, None),
    ]
    df = spark.createDataFrame(expected, "moment timestamp_ntz, held boolean")
    assert_rows_equal(
        df.select("moment", Years(2013, 2014).batches_hold("moment")), expected
    )


def test_time_arithmetic_ignores_daylight_saving_and_rounds_down(spark):
    rows = [(at("2015-03-08T01:59:59.5"), at("2015-03-08T02:30:00"))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert_rows_equal(
        df.select(seconds_between("a", "b"), seconds_between("b", "a")), [(1800, -1801)]
    )
    assert_rows_equal(
        df.select(to_ordinal_seconds("b") - to_ordinal_seconds("a")), [(1801,)]
    )


def test_digest_avoids_concatenation_collisions(spark):
    pairs = [
        ("a|", "b"),
        ("a", "|b"),
        ("", None),
        (None, ""),
        (None, None),
        ("~", "~"),
        ("1:a", ""),
        ("a", ""),
    ]
    pairs += [("", ""), ("a|1:b", ""), ("a", "b|0:")]
    keys = [
        row[0]
        for row in spark.createDataFrame(pairs, "x string, y string")
        .select(digest("x", "y"))
        .collect()
    ]
    assert None not in keys
    assert len(set(keys)) == len(pairs)


def test_periods_are_parsed_strictly_and_repaired_leniently(spark):
    # The malformed periods are synthetic test data.
    expected = [
        ("2014-03", 201403, 2014, 201403),
        ("201403", 201403, 2014, 201403),
        ("2014-13", 201413, 2014, None),
        (" 2014-03", None, None, 201403),
        ("2014/03", None, None, 201403),
        ("03.2014", None, None, 201403),
        ("2014-03-05", None, None, 201403),
        ("2014-03\n", None, None, None),
        ("٢٠١٤-٠٣", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "billing_period string")
    assert_rows_equal(
        df.select("billing_period", period_month(), period_year(), intended_month()),
        expected,
    )


def test_bytes_to_gib_is_exact_beyond_64_bits_and_rounds_half_up(spark):
    byte_counts = [
        0,
        1,
        -1,
        2**17,
        -(2**17),
        2**17 - 1,
        3 * 2**17,
        2**30 - 1,
        -(2**30) - 2**17,
        2**63 + 2**17,
        10**26 + 7,
    ]
    df = spark.createDataFrame(
        [(Decimal(count),) for count in byte_counts], "bytes decimal(38,0)"
    )
    with localcontext(prec=80):
        expected = [
            (n, (Decimal(n) / 2**30).quantize(Decimal("1e-12"), ROUND_HALF_UP))
            for n in byte_counts
        ]
    assert_rows_equal(df.select("bytes", bytes_to_gib("bytes")), expected)


def test_to_thousands_preserves_precision(spark):
    df = spark.createDataFrame(
        [(Decimal("-123456789012345678901234.56"),)], "roubles decimal(38,2)"
    )
    assert_rows_equal(
        df.select(to_thousands("roubles")), [(Decimal("-123456789012345678901.23456"),)]
    )
