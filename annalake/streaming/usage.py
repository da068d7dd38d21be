"""Tables updated incrementally from the stream of usage records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import (
    BUSINESS_YEARS,
    Years,
    to_ordinal_seconds,
    year_start,
)
from annalake.ods.batches import assign_batch_year, deduplicated_volume_expr
from annalake.operators.combine import (
    null_safe_join,
    union_all,
    null_safe_semi_join,
    null_safe_anti_join,
)
from annalake.operators.temporal import merge_spans
from annalake.session import materialize
from annalake.sources.changes import filter_from_earliest_year, upsert
from annalake.sources.feeds import TRAFFIC
from annalake.sources.tables import Warehouse
from annalake.streaming.micro_batches import (
    UNTIL_CAUGHT_UP,
    Pace,
    consume_stream,
    append_new_rows,
)
from annalake.vault import holders
from annalake.vault.model import DEVICE
from annalake.vault.staging import surrogate_key

DEVICE_HUB = "live_device_hub"
DAILY_USAGE = "daily_usage"
SESSIONS = "device_sessions"

SESSION_GAP_MINUTES = 30


def stream_device_hub(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Load each device into the hub from its first usage record. A late record can backdate its effective year."""
    records = _read_traffic_stream(spark, source, years, pace).filter(
        "device_id IS NOT NULL"
    )
    warehouse = Warehouse(spark, folder)
    consume_stream(
        records.select("device_id", "load_dttm", "src_name", "run_year"),
        warehouse,
        DEVICE_HUB,
        merge_hub,
        pace,
    )
    return warehouse.read(DEVICE_HUB).drop("run_year")


def merge_hub(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert a micro-batch into the hub. Most existing devices are unchanged and are not rewritten."""
    table = warehouse.table(DEVICE_HUB)
    existing = (
        materialize(null_safe_semi_join(table.read(), records, DEVICE.columns))
        if table.exists
        else None
    )
    devices = (
        union_all([records, existing])
        .groupBy("device_id", "src_name")
        .agg(F.expr("min(load_dttm) AS load_dttm"), F.expr("min(run_year) AS run_year"))
        .groupBy("device_id")
        .agg(
            F.expr("min(struct(load_dttm, src_name)) AS lineage"),
            F.expr("min(run_year) AS run_year"),
        )
        .select(
            surrogate_key(DEVICE),
            "device_id",
            "lineage.*",
            year_start("run_year").alias("eff_dt"),
            "run_year",
        )
    )
    stale_rows = (
        None
        if existing is None
        else null_safe_anti_join(existing, devices, ["device_id", "run_year"])
    )
    upsert(
        table,
        DEVICE.columns,
        null_safe_anti_join(devices, existing, records.columns),
        stale=stale_rows,
    )


def stream_device_holder(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain the device holder history. Out-of-order records split or close existing versions."""
    warehouse = Warehouse(spark, folder)
    observations = holders.extract_holder_observations(
        _read_traffic_stream(spark, source, years, pace)
    )
    consume_stream(observations, warehouse, holders.HOLDER_HISTORY, merge_holders, pace)
    return warehouse.read(holders.HOLDER_HISTORY).drop("run_year")


def merge_holders(warehouse: Warehouse, sightings: DataFrame) -> None:
    """Recompute the history of each device in a micro-batch, starting from its earliest new observation."""
    delivered = append_new_rows(warehouse.table("device_holder_sightings"), sightings)
    table = warehouse.table(holders.HOLDER_HISTORY)
    if table.exists:
        holders.apply_history_changes(
            table,
            materialize(
                holders.compute_history_changes(table, delivered.so_far, delivered.new)
            ),
        )
    else:
        holders.rebuild_history(table, delivered.so_far)


def stream_daily_usage(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain record counts and byte totals per subscriber and day. Final readings supersede interim ones."""
    readings = (
        _read_traffic_stream(spark, source, years, pace)
        .filter("user_id IS NOT NULL")
        .selectExpr(
            *TRAFFIC.key,
            f"{TRAFFIC.rank_by} AS total_bytes",
            "date(timestamp_src) AS usage_date",
            "run_year",
        )
    )
    warehouse = Warehouse(spark, folder)
    consume_stream(readings, warehouse, DAILY_USAGE, merge_daily_usage, pace)
    return warehouse.read(DAILY_USAGE).drop("run_year")


def merge_daily_usage(warehouse: Warehouse, readings: DataFrame) -> None:
    """Recompute the totals for each subscriber and day with a new reading in the micro-batch."""
    group_keys = ["user_id", "usage_date", "run_year"]
    totals = (
        append_new_rows(warehouse.table("daily_usage_readings"), readings)
        .related(group_keys)
        .groupBy(*group_keys, "timestamp_src", "device_id")
        .agg(deduplicated_volume_expr())
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS record_cnt"),
            F.expr("coalesce(sum(total_bytes), 0) AS total_bytes"),
        )
    )
    upsert(warehouse.table(DAILY_USAGE), group_keys, totals)


def stream_device_sessions(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Sessionize each device's records with a 30-minute inactivity gap. Late records can merge two sessions."""
    warehouse = Warehouse(spark, folder)
    consume_stream(
        holders.extract_holder_observations(
            _read_traffic_stream(spark, source, years, pace)
        ),
        warehouse,
        SESSIONS,
        merge_sessions,
        pace,
    )
    return warehouse.read(SESSIONS).drop("run_year")


def merge_sessions(warehouse: Warehouse, sightings: DataFrame) -> None:
    """Merge a micro-batch's new records with stored sessions within the session gap of their time range.

    Records in the same 30-minute bucket always share a session. They are pre-aggregated into one span, so
    the number of buckets bounds the row count of even the busiest device. Sessions are partitioned by end
    year, which lets a micro-batch prune the partitions before its earliest record.
    """
    gap = f"{SESSION_GAP_MINUTES} MINUTES"
    new_records = append_new_rows(
        warehouse.table("device_session_records"), sightings
    ).new
    time_bounds = [F.expr("min(eff_dt) AS first_at"), F.expr("max(eff_dt) AS last_at")]
    time_bucket = F.floor(
        to_ordinal_seconds("eff_dt") / (60 * SESSION_GAP_MINUTES)
    ).alias("slot")
    spans = (
        new_records.groupBy("device_id", time_bucket)
        .agg(*time_bounds, F.expr("count(*) AS record_cnt"))
        .drop("slot")
    )

    table = warehouse.table(SESSIONS)
    affected_sessions = None
    if table.exists:
        recent_sessions = filter_from_earliest_year(
            table.read(), new_records, f"eff_dt - INTERVAL {gap}"
        )
        within_gap = f"session_end >= first_at - INTERVAL {gap} AND session_start <= last_at + INTERVAL {gap}"
        new_ranges = new_records.groupBy("device_id").agg(*time_bounds)
        affected_sessions = materialize(
            null_safe_join(recent_sessions, new_ranges, ["device_id"]).filter(
                within_gap
            )
        )
        spans = spans.union(
            affected_sessions.select(
                "device_id", "session_start", "session_end", "record_cnt"
            )
        )
    sessions = merge_spans(
        spans, ["device_id"], gap, F.expr("sum(record_cnt) AS record_cnt")
    ).selectExpr(
        "device_id",
        "first_at AS session_start",
        "last_at AS session_end",
        "record_cnt",
        "year(last_at) AS run_year",
    )
    upsert(table, ["device_id", "session_start"], sessions, stale=affected_sessions)


def _read_traffic_stream(
    spark: SparkSession, source: str, years: Years, pace: Pace
) -> DataFrame:
    return assign_batch_year(
        TRAFFIC.read_stream(spark, source, pace.files_per_batch), TRAFFIC, years
    )
