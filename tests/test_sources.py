import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from annalake.functions.calendar import Years
from annalake.session import (
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
)
from annalake.sources.changes import upsert
from annalake.sources.feeds import BILLING, PAYMENT, FeedSchemaError
from annalake.sources.folders import ConcurrentWriteError, Folder, RecordLog
from annalake.sources.tables import MissingTableError, Warehouse
from annalake.streaming.payments import stream_payment_upsert
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    get_job_sql,
)
from tests.support.feeds import write_feed


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).table("numbers")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key int, value int, run_year int"
    )


def test_rejects_feed_with_missing_column_or_type_mismatch(spark, tmp_path):
    write_feed(tmp_path, BILLING, [{"user_id": 1}])
    path = tmp_path / "stg_billing.parquet"
    pq.write_table(
        pq.read_table(path)
        .drop(["tariff", "amount"])
        .append_column("amount", pa.array([1.5])),
        path,
    )
    for read in (BILLING.read, BILLING.read_stream):
        with pytest.raises(
            FeedSchemaError,
            match="tariff should be string but is missing; amount .* is double",
        ):
            read(spark, str(tmp_path))


def test_undeclared_columns_are_ignored(spark, tmp_path):
    write_feed(tmp_path, BILLING, [{"user_id": 1}])
    path = tmp_path / "stg_billing.parquet"
    pq.write_table(pq.read_table(path).add_column(0, "extra", pa.array([1])), path)
    assert BILLING.read(spark, str(tmp_path)).columns == list(BILLING.columns)


def test_year_partitioned_feed_supports_partition_pruning_and_streaming(
    spark, awkward, tmp_path
):
    payments_df = PAYMENT.read(spark, awkward).selectExpr(
        "*", "year(pay_date) AS event_year"
    )
    payments_df.write.partitionBy("event_year").parquet(
        str(tmp_path / "stg_payment.parquet")
    )
    assert_rows_equal(
        PAYMENT.read(spark, str(tmp_path)), payments_df.drop("event_year")
    )
    pruned_df = PAYMENT.read(spark, str(tmp_path), Years(2015, 2015))
    assert_rows_equal(
        pruned_df, payments_df.filter("event_year = 2015").drop("event_year")
    )
    assert "PartitionFilters: [isnotnull(event_year" in get_physical_plan(pruned_df)
    assert_matches_sql(
        stream_payment_upsert(spark, str(tmp_path)),
        get_job_sql("stream_payment_upsert"),
        awkward,
    )


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(table, rows):
    table.overwrite(rows((1, 1, 2013), (2, 2, 2014), (3, 3, 2015)), "run_year")
    before_df = table.read()
    table.replace_partitions(rows((2, 20, 2014)), "run_year", [2014, 2015])
    assert_rows_equal(table.read(), [(1, 1, 2013), (2, 20, 2014)])
    assert [path for path in before_df.inputFiles() if "run_year=2013" in path][
        0
    ] in table.read().inputFiles()
    assert before_df.count() == 3
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "run_year=2014",
        "run_year=2015",
    ]


def test_table_can_be_rewritten_from_itself_and_keeps_schema_when_empty(table, rows):
    table.overwrite(rows((1, 1, 2013)))
    table.append(table.read())
    assert table.read().count() == 2
    assert table.read_last_write().count() == 1
    table.overwrite(table.read().filter("key < 0"), "run_year")
    assert table.read().collect() == []
    assert table.read().columns == ["key", "value", "run_year"]


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    table.append(rows((1, 1, 2013), (2, 2, 2014)), "run_year")
    table.append(rows((3, 3, 2014)), "run_year")
    table.compact("run_year", most_folders=1)
    assert_rows_equal(table.read(), [(1, 1, 2013), (2, 2, 2014), (3, 3, 2014)])
    folders = {
        (Path(path).parts[-3][:7], Path(path).parts[-2])
        for path in table.read().inputFiles()
    }
    assert folders == {("write=1", "run_year=2013"), ("write=3", "run_year=2014")}


def test_scratch_scope_deletes_materialized_data_on_exit(spark):
    with scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3))]
        )
        path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert materialized_df.count() == 3 and path.exists()
    assert not path.exists()


def test_failed_write_leaves_previous_state_readable(table, rows):
    table.overwrite(rows((1, 1, 2013)), "run_year")
    failing_df = rows((2, 2, 2013), (3, 3, 2013)).filter(
        "if(key = 3, raise_error('lost'), true)"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(failing_df, "run_year", [2013])
    assert_rows_equal(table.read(), [(1, 1, 2013)])
    assert [Path(folder).name[:8] for folder in table.unused_folders()] == ["write=2-"]


def test_idempotency_stamp_is_committed_with_data(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path))
    first, second = (
        warehouse.stamped({"batch": batch_id}).table("numbers") for batch_id in (1, 2)
    )
    with pytest.raises(MissingTableError):
        first.read()
    assert not first.is_written
    first.overwrite(rows((1, 1, 2013)))
    assert first.is_written and not second.is_written
    assert warehouse.table_names() == ["numbers"]


def test_upsert_updates_moves_and_deletes_rows(table, rows):
    upsert(
        table,
        ["key"],
        rows((1, 1, 2013), (2, 2, 2014), (None, 3, 2014), (4, 4, 2014), (5, 5, 2015)),
    )
    unchanged_files = [
        path for path in table.read().inputFiles() if "run_year=2013" in path
    ]
    upsert(
        table,
        ["key"],
        rows((None, 30, 2014), (5, 50, 2016)),
        stale=rows((2, 2, 2014), (5, 5, 2015)),
    )
    assert_rows_equal(
        table.read(), [(1, 1, 2013), (None, 30, 2014), (4, 4, 2014), (5, 50, 2016)]
    )
    assert set(unchanged_files) <= set(table.read().inputFiles())


def test_upserts_are_merge_on_read_until_compaction(table, rows):
    upsert(table, ["key"], rows((1, 0, 2013), (2, 0, 2013), (3, 0, 2014)))
    for value in range(1, 11):
        upsert(table, ["key"], rows((1, value, 2013)), stale=rows((1, None, 2013)))
    upsert(table, ["key"], rows((3, 1, 2014)), stale=rows((2, 0, 2013)))
    assert table.unused_folders() == []
    assert_rows_equal(table.read(), [(1, 10, 2013), (3, 1, 2014)])
    table.compact("run_year", most_folders=5)
    assert_rows_equal(table.read(), [(1, 10, 2013), (3, 1, 2014)])
    assert_rows_equal(table.read_unamended(), [(1, 10, 2013), (3, 0, 2014)])


def test_retention_keeps_current_recently_replaced_and_uncommitted_writes(
    table, rows, monkeypatch
):
    thirty_days_ago = time.time() - timedelta(days=30).total_seconds()
    with monkeypatch.context() as patch:
        patch.setattr(time, "time", lambda: thirty_days_ago)
        table.overwrite(rows((1, 1, 2013)), "run_year")
        table.overwrite(rows((1, 2, 2013)), "run_year")
    table.overwrite(rows((1, 3, 2013)), "run_year")
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            rows((1, 4, 2013)).filter("if(key = 1, raise_error('lost'), true)"),
            "run_year",
        )

    def list_expired_writes(retention_days):
        return [
            Path(folder).name[:7]
            for folder in table.unused_folders(timedelta(days=retention_days))
        ]

    assert [
        list_expired_writes(60),
        list_expired_writes(7),
        list_expired_writes(0),
    ] == [[], ["write=1"], ["write=1", "write=2"]]


def test_record_log_returns_latest_entry_and_rejects_concurrent_write(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for sequence_number in range(1, 12):
        RecordLog(folder, "log").put(sequence_number, {"number": sequence_number})
        assert RecordLog(folder, "log").latest() == {"number": sequence_number}
    with pytest.raises(ConcurrentWriteError):
        RecordLog(folder, "log").put(11, {})


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
