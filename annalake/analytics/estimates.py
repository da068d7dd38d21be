"""Sketch-based approximate aggregations, which scan a feed once and shuffle only a few kilobytes per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years, seconds_between
from annalake.ods.batches import assign_batch_year, read_batches
from annalake.operators.combine import union_with_label
from annalake.sources.feeds import BILLING, PAYMENT, TRAFFIC, read_feeds
from annalake.sources.tables import Warehouse

# Maps each entity type to its identifier column in a usage record.
USAGE_KEYS = {"user": "user_id", "device": "device_id", "address": "device_ip_addr"}

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Tracking 3,000 items bounds each count's error at 0.1% of the rows. A 0.75% threshold therefore returns every
# item with a frequency of at least 1% and none below 0.5%, and fewer than 200 items can reach it.
MAX_TRACKED_ITEMS = 3000
HEAVY_HITTER_THRESHOLD = 0.0075
HEAVY_HITTER_CANDIDATES = 200


def approx_active_counts(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Write monthly HyperLogLog sketches of active subscribers, devices and addresses, and estimate distinct counts."""
    # hll_sketch_agg ignores empty strings, so prefix every value to make sure they are counted.
    sketch_exprs = [
        F.expr(
            f"hll_sketch_agg(concat('=', {column}), {HLL_LG_CONFIG_K}) AS {entity_type}_sketch"
        )
        for entity_type, column in USAGE_KEYS.items()
    ]
    traffic_by_month = read_batches(spark, source, TRAFFIC, years).groupBy(
        "run_year", F.month("timestamp_src").alias("month")
    )
    table = Warehouse(spark, folder).table("monthly_activity_sketches")
    table.replace_partitions(
        traffic_by_month.agg(F.expr("count(*) AS row_count"), *sketch_exprs),
        "run_year",
        years,
    )
    return estimate_active_counts(table.read())


def estimate_active_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate distinct counts per ``span``: each month, each year and 'all'."""
    span_expr = "explode(array(format_string('%d-%02d', run_year, month), string(run_year), 'all'))"
    estimate_exprs = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg({entity_type}_sketch)) AS {entity_type}_cnt"
        )
        for entity_type in USAGE_KEYS
    ]
    sketches_by_span = monthly_sketches.withColumn("span", F.expr(span_expr)).groupBy(
        "span"
    )
    return sketches_by_span.agg(F.expr("sum(row_count) AS row_count"), *estimate_exprs)


def approx_delivery_delay(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Estimate ingestion delay quantiles per source system, which show how long a yearly run should wait."""
    feeds = (PAYMENT, BILLING, TRAFFIC)
    delays_by_feed = {
        feed.name: assign_batch_year(df, feed, years).select(
            "src_name",
            "run_year",
            seconds_between(feed.time, "load_dttm").alias("delay"),
        )
        for feed, df in zip(feeds, read_feeds(spark, source, *feeds, years=years))
    }
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        union_with_label("feed", delays_by_feed)
        .groupBy("feed", "src_name", "run_year")
        .agg(F.expr("count(*) AS row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(DELAY_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def approx_heavy_keys(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Find heavy hitters: subscribers, devices and addresses with about 1% or more of a year's usage rows."""
    sketch_exprs = [
        F.expr(
            f"approx_top_k(CAST({column} AS STRING), {HEAVY_HITTER_CANDIDATES}, {MAX_TRACKED_ITEMS})"
        ).alias(entity_type)
        for entity_type, column in USAGE_KEYS.items()
    ]
    return (
        read_batches(spark, source, TRAFFIC, years)
        .groupBy("run_year")
        .agg(F.expr("count(*) AS batch_rows"), *sketch_exprs)
        .unpivot(["run_year", "batch_rows"], list(USAGE_KEYS), "kind", "candidates")
        .selectExpr(
            "run_year", "kind", "inline(candidates) AS (nkey, est_rows)", "batch_rows"
        )
        .filter(
            f"nkey IS NOT NULL AND est_rows >= {HEAVY_HITTER_THRESHOLD} * batch_rows"
        )
    )
