"""Schemas and deduplication keys for the five raw feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from annalake.functions.calendar import Years
from annalake.session import run_concurrently
from annalake.sources.folders import Folder

# Spark cannot skip Parquet row groups using ``timestamp_ntz`` predicates. A feed can instead be partitioned by this
# column, the year of its ``time``, so that partition pruning limits a yearly run to that year's files.
YEAR_PARTITION = "event_year"


class FeedSchemaError(ValueError):
    """Raised when a declared column is missing from a feed or has the wrong data type."""


@dataclass(frozen=True, eq=False)
class Feed:
    """A Parquet file or directory named ``<table>.parquet`` in the source directory."""

    name: str
    table: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def check(self, actual_schema: StructType) -> None:
        """Fail fast on missing or mistyped columns, which the Parquet reader would read as null or fail on later."""
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        errors = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.columns.items()
            if actual_types.get(column) != expected_type
        ]
        if errors:
            raise FeedSchemaError(f"{self.table}: {'; '.join(errors)}")

    def read(
        self, spark: SparkSession, source: str, years: Years | None = None
    ) -> DataFrame:
        """Read the declared columns, pruning partitions outside ``years`` if the feed is partitioned by year."""
        df = spark.read.schema(self.schema).parquet(self._checked_path(spark, source))
        if years is not None and YEAR_PARTITION in df.columns:
            df = df.filter(years.include(YEAR_PARTITION))
        return df.select(*self.columns)

    def read_stream(
        self, spark: SparkSession, source: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the feed as a stream that processes each file once, regardless of its modification time."""
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._checked_path(spark, source)
        if not Folder(spark, source).has_folder(self._file_name):
            # The streaming file source rejects a single-file path but accepts a glob that matches it.
            path = f"{source}/{{{self._file_name}}}"
        return reader.parquet(path).select(*self.columns)

    @property
    def _file_name(self) -> str:
        return f"{self.table}.parquet"

    def _checked_path(self, spark: SparkSession, source: str) -> str:
        path = f"{source}/{self._file_name}"
        self.check(spark.read.parquet(path).schema)
        return path


@dataclass(frozen=True, eq=False)
class EventFeed(Feed):
    """A feed of timestamped events that may contain duplicates.

    ``time`` is the event time that assigns a row to its yearly batch. Each batch is deduplicated on ``key``,
    keeping the row with the highest ``rank_by``.

    ``cluster`` is a subset of the key shared by many records. Clustering on it improves storage and shuffle compression.
    """

    time: str
    key: tuple[str, ...]
    rank_by: str
    cluster: tuple[str, ...] = ()

    @property
    def ranking(self) -> list[str]:
        """Return ``rank_by`` and the tie-breakers that make deduplication independent of input order."""
        return [
            sort_expr
            for sort_expr in dict.fromkeys([self.rank_by, "load_dttm", *self.columns])
            if sort_expr not in self.key
        ]


_LINEAGE_SCHEMA = {"src_name": "string", "load_dttm": "timestamp_ntz"}

PAYMENT = EventFeed(
    name="payment",
    table="stg_payment",
    columns={
        "user_id": "bigint",
        "pay_doc_type": "string",
        "pay_doc_num": "bigint",
        "account": "string",
        "phone": "string",
        "billing_period": "string",
        "pay_date": "timestamp_ntz",
        "amount": "decimal(18,2)",
        **_LINEAGE_SCHEMA,
    },
    time="pay_date",
    key=("pay_doc_num",),
    rank_by="pay_date",
)

BILLING = EventFeed(
    name="billing",
    table="stg_billing",
    columns={
        "user_id": "bigint",
        "billing_period": "string",
        "service": "string",
        "tariff": "string",
        "amount": "decimal(18,2)",
        "created_at": "timestamp_ntz",
        **_LINEAGE_SCHEMA,
    },
    time="created_at",
    key=("user_id", "billing_period", "service", "tariff"),
    rank_by="created_at",
    cluster=("user_id",),
)

TRAFFIC = EventFeed(
    name="traffic",
    table="stg_traffic",
    columns={
        "user_id": "bigint",
        "timestamp_src": "timestamp_ntz",
        "device_id": "string",
        "device_ip_addr": "string",
        "bytes_sent": "bigint",
        "bytes_received": "bigint",
        **_LINEAGE_SCHEMA,
    },
    time="timestamp_src",
    key=("user_id", "timestamp_src", "device_id"),
    rank_by="bytes_sent + bytes_received",
    cluster=("user_id", "device_id"),
)

ISSUE = EventFeed(
    name="issue",
    table="stg_issue",
    columns={
        "user_id": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "title": "string",
        "description": "string",
        "service": "string",
        **_LINEAGE_SCHEMA,
        "hashsum": "string",
    },
    time="greatest(start_time, end_time)",
    key=("hashsum",),
    rank_by="end_time",
)

MASTER = Feed(
    name="mdm_user",
    table="mdm_user",
    columns={
        "user_id": "bigint",
        "legal_type": "string",
        "district": "string",
        "registered_at": "timestamp_ntz",
        "billing_mode": "string",
        "is_vip": "boolean",
        **_LINEAGE_SCHEMA,
        "hashsum": "string",
        "snapshot_year": "int",
    },
)

EVENT_FEEDS = (TRAFFIC, BILLING, PAYMENT, ISSUE)
FEEDS = (*EVENT_FEEDS, MASTER)


def read_feeds(
    spark: SparkSession, source: str, *feeds: Feed, years: Years | None = None
) -> list[DataFrame]:
    """Read multiple feeds, validating their schemas concurrently."""
    return run_concurrently(
        spark, [partial(feed.read, spark, source, years) for feed in feeds]
    )
