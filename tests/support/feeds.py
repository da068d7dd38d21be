"""Helpers for building test feeds. All subscribers, accounts, phones, addresses and tickets are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from annalake.sources.feeds import BILLING, FEEDS, ISSUE, MASTER, PAYMENT, TRAFFIC, Feed

Rows = list[dict[str, Any]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Offsets at, or just past, the time boundaries used by the jobs.
TIME_OFFSETS = [
    *(
        timedelta(seconds=seconds)
        for seconds in (0, 0, 0, -1, -1, -0.5, 0.5, 1, 1.5, 1800, 1800.000001, 3600)
    ),
    *(timedelta(days=days) for days in (-7, 30, 31, 37)),
]
PERIODS = [
    *(f"{year}-{month:02}" for year in (2013, 2014, 2016, 2017) for month in (1, 12)),
    *(
        "201403",
        "2014-13",
        "2018-01",
        "2014/03",
        "03.2014",
        "2014-03-05",
        " 2014-01",
        "2014-01\n",
        "n/a",
        "",
        None,
    ),
]
# U+FFFD sorts before the emoji by code point, but after it in UTF-16.
TEXTS = ["tv", "TV", "tv ", "связь", "a|1:", "�", "😕", "", None]
AMOUNTS = [
    *map(
        Decimal,
        ("0.00", "0.01", "100.00", "100.00", "250.55", "-30.00", "90000000000.99"),
    ),
    None,
]
BYTES = [0, 1, 5, 6, -7, 131072, 200 * 1024**3, None]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_feed(
    source_dir: Path,
    feed: Feed,
    rows: Sequence[Mapping[str, Any]],
    part: int | None = None,
) -> None:
    """Write a feed as one Parquet file, or as part file ``part``. Omitted columns without a default are null."""
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in feed.columns.items()]
    )
    rows_with_defaults = [
        {"src_name": "test", "load_dttm": at("2018-01-01"), **row} for row in rows
    ]
    path = source_dir / f"{feed.table}.parquet"
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)


def write_feeds(
    source_dir: Path, rows_by_feed: Mapping[Feed, Sequence[Mapping[str, Any]]]
) -> str:
    """Write all five feeds and return the source directory. Omitted feeds are written with no rows."""
    for feed in FEEDS:
        write_feed(source_dir, feed, rows_by_feed.get(feed, []))
    return str(source_dir)


def generate_edge_case_feeds(seed: int) -> dict[Feed, Rows]:
    """Generate random low-cardinality feeds so that ties, nulls, duplicates and boundary values are common."""
    rng = random.Random(seed)
    choice = rng.choice
    # In 2015, the third timestamp falls in a daylight saving gap in the test time zone.
    base_times = [
        at(f"{year}-{day}")
        for year in range(2013, 2019)
        for day in ("01-01", "07-01", "03-08T02:30")
    ]
    user_ids = [*range(1, 9), 1, 1, 1, 99, None]

    def generate_timestamp() -> datetime | None:
        if rng.random() < 0.04:
            return choice([None, at("1970-01-01"), at("2036-02-07")])
        return choice(base_times) + choice(TIME_OFFSETS)

    def generate_events(count: int, time_column: str, **columns: Sequence[Any]) -> Rows:
        rows = []
        for _ in range(count):
            event_time = generate_timestamp()
            load_time = (event_time or choice(base_times)) + timedelta(
                days=choice([-1, 1, 1, 2, 2, 3, 400])
            )
            row = {column: choice(values) for column, values in columns.items()}
            rows.append(
                {
                    **row,
                    time_column: event_time,
                    "src_name": choice("ab"),
                    "load_dttm": load_time,
                }
            )
        near_duplicates = [
            {**row, (column := choice(list(columns))): choice(columns[column])}
            for row in rows[: count // 4]
        ]
        return [*rows, *near_duplicates, *rng.sample(rows, count // 8)]

    def make_year_boundary_rows(time_column: str, **columns: Any) -> Rows:
        event_times = [at("2014-12-31T23:59:59"), at("2015-01-01")]
        base_row = {
            "user_id": 1,
            "billing_period": "2014-12",
            "amount": Decimal("7.77"),
            "src_name": "a",
            **columns,
        }
        return [
            {**base_row, time_column: event_time, "load_dttm": event_time}
            for event_time in event_times
        ]

    master_rows = []
    for user_id in range(1, 25):
        for year in range(2012, 2019):
            if user_id == 1 or rng.random() < (0.8 if user_id < 12 else 0.35):
                row = {
                    "user_id": user_id,
                    "legal_type": choice(
                        ["company", "person", "person", "PERSON", None]
                    ),
                    "district": choice(["north", "north", "север", None]),
                    "registered_at": choice(
                        [base_times[user_id % len(base_times)]] * 4
                        + [at("2009-05-05"), None]
                    ),
                    "billing_mode": choice(["prepaid", "invoice", None]),
                    "is_vip": choice([True, False, False, False, None]),
                    "src_name": choice("ab"),
                    "load_dttm": at(f"{year + 1}-01-0{choice('12')}"),
                    "hashsum": choice("xxy"),
                    "snapshot_year": year,
                }
                master_rows += [row] * choice([1, 1, 2])

    transaction_columns = {
        "user_id": user_ids,
        "billing_period": PERIODS,
        "amount": AMOUNTS,
    }
    contact_columns = {
        "account": ["A", "A", "A", "B", "", None],
        "phone": ["A", "1", "1", "", None],
    }
    pay_doc_columns = {
        "pay_doc_num": [*range(90), *[0] * 20, None],
        "pay_doc_type": ["card", "CARD", None],
    }
    return {
        TRAFFIC: generate_events(
            500,
            "timestamp_src",
            user_id=user_ids,
            device_id=[*TEXTS, "gateway", "gateway", "gateway"],
            device_ip_addr=["10.0.0.1", "10.0.0.1", "10.0.0.2", "::1", None],
            bytes_sent=BYTES,
            bytes_received=BYTES,
        ),
        BILLING: generate_events(
            600,
            "created_at",
            **transaction_columns,
            service=["tv", "tv", "tv ", None],
            tariff=["s", "m", "", None],
        )
        + make_year_boundary_rows("created_at", service="voice", tariff="s"),
        PAYMENT: generate_events(
            600, "pay_date", **transaction_columns, **contact_columns, **pay_doc_columns
        )
        + make_year_boundary_rows("pay_date", pay_doc_num=1000),
        ISSUE: generate_events(
            200,
            "start_time",
            user_id=user_ids,
            end_time=[*(generate_timestamp() for _ in range(30)), *[None] * 20],
            title=["down", "down", "down", None],
            description=["slow", "slow", "slow", "😕", "�"],
            service=TEXTS,
            hashsum=[f"t{number}" for number in range(45)],
        ),
        MASTER: master_rows,
    }
