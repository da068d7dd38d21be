import pytest

from annalake.audits.comparison import count_row_differences, compare_tables
from annalake.catalog import JOBS
from annalake.cli import main
from annalake.sources.tables import Warehouse
from tests.support.compare import assert_rows_equal


def test_row_diff_counts_duplicates_and_nulls_and_aligns_types(spark):
    left_df = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "y"), (2, None, "x"), (None, None, "x")],
        "number bigint, text string, key string",
    )
    right_df = spark.createDataFrame(
        [(1.0, "a"), (2.0, ""), (None, None)], "number double, text string"
    )
    assert_rows_equal(count_row_differences(left_df, right_df), [(2, 2, 1, "key")])
    assert_rows_equal(
        count_row_differences(left_df.limit(0), left_df.limit(0)), [(0, 0, 0, "")]
    )
    with pytest.raises(ValueError, match="no column in common"):
        count_row_differences(left_df.select("key"), right_df)


def test_two_loads_of_the_same_feeds_do_not_differ(spark, awkward, tmp_path):
    first, second = (
        Warehouse(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    for warehouse in (first, second):
        JOBS["dm_dim_reg_per"](spark, awkward, folder=warehouse.root.url)
    diff_df = compare_tables(first, second).selectExpr(
        "table", "in_both > 0", "only_ours + only_theirs"
    )
    assert_rows_equal(diff_df, [("sat_reg_per", True, 0), ("dm_dim_reg_per", True, 0)])
    main(["compare", "--warehouse", first.root.url, "--other", second.root.url])
