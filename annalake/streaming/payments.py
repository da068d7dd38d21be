"""Tables updated incrementally from the payment and billing streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years, year_start
from annalake.functions.ordering import max_struct
from annalake.ods.batches import drop_null_payment_keys, assign_batch_year
from annalake.operators.combine import null_safe_join, union_all, null_safe_semi_join
from annalake.operators.running import with_running_aggregates
from annalake.operators.skew import detect_skewed_keys
from annalake.operators.temporal import merge_spans
from annalake.session import materialize
from annalake.sources.changes import (
    filter_from_earliest_year,
    collect_run_years,
    upsert,
)
from annalake.sources.feeds import BILLING, PAYMENT
from annalake.sources.tables import Warehouse
from annalake.streaming.micro_batches import (
    UNTIL_CAUGHT_UP,
    Pace,
    consume_stream,
    append_new_rows,
)

LIVE_PAYMENTS = "live_payments"
BILL_MATCHES = "bill_payment_matches"

# A payment matches a bill if it is made within this window, in days before and after the bill (inclusive).
MATCH_DAYS_EARLY = 7
MATCH_DAYS_LATE = 30


def stream_payment_upsert(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain the live posting for each payment document and year, with its ``duplicates`` count."""
    postings = assign_batch_year(
        PAYMENT.read_stream(spark, source, pace.files_per_batch), PAYMENT, years
    )
    warehouse = Warehouse(spark, folder)
    consume_stream(
        drop_null_payment_keys(postings, PAYMENT),
        warehouse,
        LIVE_PAYMENTS,
        merge_postings,
        pace,
    )
    return warehouse.read(LIVE_PAYMENTS).drop("run_year")


def merge_postings(warehouse: Warehouse, postings: DataFrame) -> None:
    """Deduplicate a micro-batch against stored postings and upsert the top-ranked one per document and year."""
    table = warehouse.table(LIVE_PAYMENTS)
    document_keys = ["pay_doc_num", "run_year"]
    candidates = postings.withColumn("duplicates", F.lit(0))
    if table.exists:
        existing = table.read().filter(
            F.col("run_year").isin(collect_run_years(postings))
        )
        candidates = union_all(
            [candidates, null_safe_semi_join(existing, postings, document_keys)]
        )
    deduplicated = candidates.groupBy(*document_keys).agg(
        max_struct(PAYMENT.ranking, nulls_greatest=True).alias("winner"),
        F.expr("sum(duplicates + 1) - 1 AS duplicates"),
    )
    value_columns = [
        f"winner.{column}" for column in PAYMENT.columns if column not in document_keys
    ]
    updates = deduplicated.select(
        year_start("run_year").alias("tech_dt"),
        "pay_doc_num",
        *value_columns,
        "duplicates",
        "run_year",
    )
    upsert(table, document_keys, updates)


def stream_bill_payment_match(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain the count of matching payment documents and the first payment time for each issue of a bill."""
    bills, payments = (
        assign_batch_year(
            feed.read_stream(spark, source, pace.files_per_batch), feed, years
        )
        for feed in (BILLING, PAYMENT)
    )
    required_columns = ["user_id", "billing_period", "pay_doc_num"]
    entries = [
        bills.selectExpr(*BILLING.key, "created_at AS booked_at", "run_year"),
        payments.dropna(subset=required_columns).selectExpr(
            *required_columns, "pay_date AS booked_at", "run_year"
        ),
    ]
    warehouse = Warehouse(spark, folder)
    consume_stream(union_all(entries), warehouse, BILL_MATCHES, merge_matches, pace)
    return warehouse.read(BILL_MATCHES).drop("run_year")


def merge_matches(warehouse: Warehouse, entries: DataFrame) -> None:
    """Recompute matches for the bills a micro-batch may affect, using the entries in their match windows."""
    delivered = append_new_rows(warehouse.table("bill_payment_entries"), entries)
    table = warehouse.table(BILL_MATCHES)
    account_keys = ["user_id", "billing_period"]
    bill_keys = [*BILLING.key, "created_at"]
    if delivered.is_first:
        upsert(table, bill_keys, match_bills(delivered.so_far))
        return
    early = f"INTERVAL {MATCH_DAYS_EARLY} DAYS"
    late = f"INTERVAL {MATCH_DAYS_LATE} DAYS"
    affected_ranges = delivered.new.groupBy(*account_keys).agg(
        F.expr(f"min(booked_at) - {late} AS _from"),
        F.expr(f"max(booked_at) + {early} AS _through"),
    )
    recent_entries = filter_from_earliest_year(
        delivered.so_far, delivered.new, f"booked_at - {late} - {early}"
    )
    in_match_window = f"booked_at BETWEEN _from - {early} AND _through + {late}"
    candidates = materialize(
        null_safe_join(recent_entries, affected_ranges, account_keys).filter(
            in_match_window
        )
    )
    matches = null_safe_join(match_bills(candidates), affected_ranges, account_keys)
    upsert(
        table,
        bill_keys,
        matches.filter("created_at BETWEEN _from AND _through").drop(
            "_from", "_through"
        ),
    )


def match_bills(entries: DataFrame) -> DataFrame:
    """Count the payment documents that match each bill, using a sweep line instead of a range join.

    A document matches the bills issued within a span around each of its postings. In reverse time order, a
    running count is incremented on entering a span and decremented on leaving it, so at each bill it equals the
    number of matching documents. Each document's spans are merged first to avoid double counting.
    """
    bills = entries.filter("pay_doc_num IS NULL")
    payments = entries.filter("pay_doc_num IS NOT NULL")
    account_keys = ["user_id", "billing_period"]
    document_keys = [*account_keys, "pay_doc_num"]
    daily_spans = payments.groupBy(
        *document_keys, F.col("booked_at").cast("date").alias("day")
    ).agg(F.expr("min(booked_at) AS first_at"), F.expr("max(booked_at) AS last_at"))
    spans = merge_spans(
        daily_spans, document_keys, f"{MATCH_DAYS_EARLY + MATCH_DAYS_LATE} DAYS"
    )
    early = f"INTERVAL {MATCH_DAYS_EARLY} DAYS"
    late = f"INTERVAL {MATCH_DAYS_LATE} DAYS"
    # Both bounds are inclusive, so on timestamp ties increments sort before bills and decrements after them.
    events = [
        bills.selectExpr(
            *BILLING.key, "run_year", "booked_at AS at", "0 AS documents", "0 AS turn"
        ),
        spans.selectExpr(
            *account_keys,
            f"stack(2, last_at + {early}, 1, -1, first_at - {late}, -1, 1) AS (at, documents, turn)",
        ),
        payments.selectExpr(
            *account_keys,
            f"booked_at + {early} AS at",
            "booked_at AS paid_at",
            "-1 AS turn",
        ),
    ]
    aggregates = {"documents": F.sum, "paid_at": F.min}
    running_df = with_running_aggregates(
        union_all(events),
        detect_skewed_keys(entries, account_keys),
        [F.desc("at"), "turn"],
        aggregates,
    )
    return running_df.filter("turn = 0").selectExpr(
        *BILLING.key,
        "at AS created_at",
        "documents AS document_cnt",
        "if(documents > 0, paid_at, NULL) AS first_paid_at",
        "run_year",
    )
