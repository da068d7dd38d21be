"""Forecast each subscriber's total billed amount for the next year.

Bills recur monthly, so the best predictor is the annual run rate: 12 times the monthly cost of a subscriber's
services at year end. The model learns the ratio of the next year's total to that rate, grouped by the
number of months since the last bill. It uses medians, which minimise absolute error and are robust to
outliers such as corporate accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.functions.units import sum_money
from annalake.ods.batches import listed_users, live_rows, read_batches
from annalake.operators.combine import union_all
from annalake.operators.running import with_running_aggregates
from annalake.operators.skew import detect_skewed_keys
from annalake.session import materialize
from annalake.sources.feeds import BILLING
from annalake.sources.tables import Warehouse

FORECAST_MODEL = "billing_forecast_model"

# The run rate is computed from bills issued from this month through year end.
FIRST_RECENT_MONTH = 10


def compute_run_rates(bills_df: DataFrame) -> DataFrame:
    """Compute the billed ``total`` and the year-end ``run_rate`` and ``idle_months`` per subscriber and year."""
    recent_amount = f"if(month(created_at) >= {FIRST_RECENT_MONTH}, amount, NULL)"
    # With three or more bills, drop the highest and lowest to exclude one-off charges and credits.
    trimmed_mean = "if(bills > 2, (recent - lowest - highest) / (bills - 2), recent / nullif(bills, 0))"
    return (
        bills_df.groupBy("user_id", "run_year", F.expr("lower(trim(service))"))
        .agg(
            F.expr("sum(amount) AS total"),
            F.expr("max(month(created_at)) AS last_month"),
            F.expr(f"count({recent_amount}) AS bills"),
            F.expr(f"sum({recent_amount}) AS recent"),
            F.expr(f"min({recent_amount}) AS lowest"),
            F.expr(f"max({recent_amount}) AS highest"),
        )
        .groupBy("user_id", "run_year")
        .agg(
            F.expr("CAST(sum(total) AS DOUBLE) AS total"),
            F.expr(f"12 * CAST(sum({trimmed_mean}) AS DOUBLE) AS run_rate"),
            F.expr("12 - max(last_month) AS idle_months"),
        )
    )


def fit_growth(rates_df: DataFrame, last_year: int) -> DataFrame:
    """Compute the exact median ``growth`` (next year's total / run rate) per ``idle_months``, up to ``last_year``.

    Even-sized groups use the lower median. Most subscribers have zero idle months, so ranking is skew-aware.
    """
    next_year_window = (
        Window.partitionBy("user_id").orderBy("run_year").rangeBetween(1, 1)
    )
    ratios = materialize(
        rates_df.withColumn("next_total", F.max("total").over(next_year_window))
        .filter(f"run_year < {last_year} AND run_rate > 0")
        .selectExpr(
            "idle_months", "coalesce(next_total, 0) / run_rate AS growth", "1L AS rank"
        )
    )
    ranked = with_running_aggregates(
        ratios, detect_skewed_keys(ratios, ["idle_months"]), ["growth"], {"rank": F.sum}
    )
    # Safe to broadcast: there is at most one count per month of the year.
    counts = F.broadcast(ratios.groupBy("idle_months").count())
    return (
        ranked.join(counts, "idle_months")
        .filter("rank = (count + 1) div 2")
        .select("idle_months", "growth")
    )


def billing_forecast(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Forecast final-year billing for the prior year's subscribers, using only data loaded by the prior year's end.

    ``last_year`` and ``actual`` hold the actual totals of the prior and final year, for evaluating the forecast.
    The model is saved as a table.
    """
    base_year = years.last - 1
    batches_df = read_batches(spark, source, BILLING, years)
    train_df = batches_df.filter(
        f"run_year <= {base_year} AND year(load_dttm) <= {base_year} AND user_id IS NOT NULL"
    )
    rates_df = materialize(
        compute_run_rates(live_rows(train_df, BILLING, "amount", "created_at"))
    )
    model_table = Warehouse(spark, folder).table(FORECAST_MODEL)
    model_table.overwrite(fit_growth(rates_df, base_year))

    # Safe to broadcast: the model has at most one row per month of the year.
    forecasts_df = (
        rates_df.filter(f"run_year = {base_year}")
        .join(F.broadcast(model_table.read()), "idle_months", "left")
        .selectExpr("user_id", "run_rate * coalesce(growth, 1) AS forecast")
    )
    actuals_df = live_rows(
        batches_df.filter(f"run_year >= {base_year}"), BILLING, "amount"
    )
    return (
        union_all([actuals_df, forecasts_df])
        .groupBy("user_id")
        .agg(
            sum_money(f"if(run_year = {base_year}, amount, NULL)").alias("last_year"),
            sum_money(f"if(run_year = {years.last}, amount, NULL)").alias("actual"),
            F.expr("round(greatest(max(forecast), 0), 2) AS forecast"),
        )
        .join(
            listed_users(spark, source, Years(base_year, base_year)).drop("run_year"),
            "user_id",
            "right",
        )
        .fillna(0)
    )
