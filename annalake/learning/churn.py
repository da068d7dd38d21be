"""Churn prediction: identify subscribers likely to be absent from the next master data extract."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.learning.models import load_model, save_model
from annalake.ods.batches import assign_batch_year, listed_users
from annalake.operators.combine import union_all
from annalake.session import materialize
from annalake.sources.feeds import EVENT_FEEDS, EventFeed, read_feeds
from annalake.sources.tables import Warehouse

CHURN_MODEL = "churn"

# Three features per feed and year: event count, share of events in the last quarter, and recency of the last event.
FEATURES = {
    f"{feed.name}_{feature}": formula.format(feed=feed.name)
    for feed in EVENT_FEEDS
    for feature, formula in {
        "volume": "log1p({feed}_rows)",
        "trend": "({feed}_last_quarter + 0.25D) / ({feed}_rows + 1)",
        "silence": "log1p(366 - {feed}_last_day)",
    }.items()
}


def build_churn_dataset(spark: SparkSession, source: str, years: Years) -> DataFrame:
    """Build the features and ``churned`` label per listed subscriber and year, excluding the final year.

    To avoid data leakage, each year's features use only rows loaded by the end of that year.
    """
    feature_years = Years(years.first, years.last - 1)
    feeds = zip(
        EVENT_FEEDS, read_feeds(spark, source, *EVENT_FEEDS, years=feature_years)
    )
    activity_dfs = [
        _aggregate_yearly_activity(assign_batch_year(df, feed, feature_years), feed)
        for feed, df in feeds
    ]
    membership_df = listed_users(spark, source, years).selectExpr(
        "user_id",
        "stack(2, run_year, 1, 0, run_year - 1, 0, 1) AS (run_year, listed, listed_next_year)",
    )
    combined_df = union_all([membership_df, *activity_dfs])
    metric_columns = [
        column
        for column in combined_df.columns
        if column not in ("user_id", "run_year")
    ]
    return (
        combined_df.groupBy("user_id", "run_year")
        .agg(
            *(
                F.expr(f"coalesce(max({column}), 0) AS {column}")
                for column in metric_columns
            )
        )
        .filter(F.expr("listed = 1") & feature_years.include("run_year"))
        .selectExpr(
            "user_id",
            "run_year",
            "listed_next_year = 0 AS churned",
            *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
        )
    )


def churn_score(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Score subscribers in the second-to-last year with a model trained on earlier years, and save the model.

    The final extract only supplies the ``churned`` label for evaluation. Scores are rounded to six decimal places,
    as further digits depend on floating-point summation order. If the training set is empty, all scores are 0.5.
    """
    dataset_df = materialize(build_churn_dataset(spark, source, years))
    train_df = dataset_df.filter(f"run_year < {years.last - 1}").withColumn(
        "label", F.col("churned").cast("double")
    )
    test_df = dataset_df.filter(f"run_year = {years.last - 1}")
    if train_df.isEmpty():
        return test_df.selectExpr("user_id", "churned", "0.5D AS score")

    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=30, tol=1e-4),
    ]
    warehouse = Warehouse(spark, folder)
    save_model(warehouse, CHURN_MODEL, Pipeline(stages=stages).fit(train_df))
    score = F.round(vector_to_array("probability")[1], 6)
    return (
        load_model(warehouse, CHURN_MODEL)
        .transform(test_df)
        .select("user_id", "churned", score.alias("score"))
    )


def _aggregate_yearly_activity(batches_df: DataFrame, feed: EventFeed) -> DataFrame:
    return (
        batches_df.filter("year(load_dttm) <= run_year")
        .groupBy("user_id", "run_year")
        .agg(
            F.expr(f"count(*) AS {feed.name}_rows"),
            F.expr(f"count_if(quarter({feed.time}) = 4) AS {feed.name}_last_quarter"),
            F.expr(f"max(dayofyear({feed.time})) AS {feed.name}_last_day"),
        )
    )
