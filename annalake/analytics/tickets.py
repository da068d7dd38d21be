"""Support ticket backlog report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.ods.batches import get_latest_tickets
from annalake.sources.feeds import ISSUE


def issue_backlog_daily(
    spark: SparkSession, source: str, years: Years = BUSINESS_YEARS
) -> DataFrame:
    """Count the tickets open at the end of each day per service, and how many of them are over 30 days old.

    To avoid exploding tickets into one row per open day, each ticket emits count deltas on the days it opens,
    exceeds 30 days of age and closes. The deltas are summed per day, and their running total is the backlog.
    """
    start_date = f"make_date({years.first}, 1, 1)"
    end_date_exclusive = f"make_date({years.last + 1}, 1, 1)"
    ticket_intervals = (
        get_latest_tickets(ISSUE.read(spark, source))
        .filter("start_time IS NOT NULL")
        .selectExpr(
            "service",
            f"greatest(CAST(start_time AS DATE), {start_date}) AS opens",
            f"greatest(CAST(start_time AS DATE) + 31, {start_date}) AS ages",
            f"least(CAST(end_time AS DATE), {end_date_exclusive}) AS closes",
        )
        .filter("opens < closes")
    )
    deltas_expr = "stack(3, opens, 1, 0, least(ages, closes), 0, 1, closes, -1, -1) AS (day, opened, aged)"
    service_window = Window.partitionBy("service").orderBy("day")
    running_totals = (
        ticket_intervals.selectExpr("service", deltas_expr)
        .groupBy("service", "day")
        .agg(F.expr("sum(opened) AS opened"), F.expr("sum(aged) AS aged"))
        .withColumns(
            {
                "open_tickets": F.sum("opened").over(service_window),
                "older_30_days": F.sum("aged").over(service_window),
                "next_mark": F.lead("day").over(service_window),
            }
        )
    )
    return running_totals.filter("open_tickets > 0").selectExpr(
        "service",
        "explode(sequence(day, next_mark - 1)) AS backlog_date",
        "open_tickets",
        "older_30_days",
    )
