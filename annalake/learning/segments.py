"""Behavioural segmentation of subscribers by yearly billing, payments, support tickets and usage."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.learning.models import save_model
from annalake.mart.measures import MEASURES, build_user_measures
from annalake.plans import reuse
from annalake.session import materialize
from annalake.sources.tables import Warehouse

SEGMENT_MODEL = "usage_segments"
NUM_SEGMENTS = 5
POINTS_PER_TASK = 500_000

# Measures span orders of magnitude, so they are log-transformed before computing distances.
LOG_FEATURES = {
    measure: f"log1p(greatest(CAST({measure} AS DOUBLE), 0))" for measure in MEASURES
}


def usage_segments(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Assign each subscriber-year to one of five k-means segments, and save the scaler and centroids."""
    measures = build_user_measures(
        reuse.get_or_build_activity(spark, source, years, folder)
    ).filter("billing_year = run_year")
    return cluster_usage(
        materialize(measures.select("run_year", "user_id", *MEASURES)),
        Warehouse(spark, folder),
    )


def cluster_usage(usage_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Cluster (``run_year``, ``user_id``) rows on the four measures; if all are constant, assign a single segment."""
    stats = usage_df.agg(
        F.expr("count(*) AS points"),
        *(
            F.expr(f"struct(avg({log}) AS mean, stddev_pop({log}) AS spread) AS {m}")
            for m, log in LOG_FEATURES.items()
        ),
    ).first()
    if not any(round(stats[measure].spread or 0, 9) for measure in MEASURES):
        return usage_df.selectExpr("run_year", "user_id", "0 AS segment")

    # K-means initialisation samples rows by position, so partitioning and sort order must depend only on the data.
    num_partitions = 1 + stats.points // POINTS_PER_TASK
    train_df = usage_df.repartition(
        num_partitions, "run_year", "user_id"
    ).sortWithinPartitions("run_year", "user_id")
    stages = [
        _build_scaler(stats),
        VectorAssembler(
            inputCols=[f"{measure}_scaled" for measure in MEASURES],
            outputCol="features",
        ),
        KMeans(k=NUM_SEGMENTS, predictionCol="segment", seed=1, maxIter=50, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    save_model(warehouse, SEGMENT_MODEL, model)
    return model.transform(usage_df).select("run_year", "user_id", "segment")


def _build_scaler(stats: Row) -> SQLTransformer:
    """Build a transformer that standardises each log feature to zero mean and unit variance, or to 0 if constant.

    Statistics are rounded to nine decimal places, as further digits depend on floating-point summation order.
    """
    scaled_exprs = [
        f"coalesce(try_divide({log} - {stats[m].mean:.9f}D, {stats[m].spread:.9f}D), 0) AS {m}_scaled"
        for m, log in LOG_FEATURES.items()
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )
