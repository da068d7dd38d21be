"""Text classification for routing support tickets to the relevant service."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.learning.models import save_model
from annalake.ods.batches import get_latest_tickets
from annalake.session import materialize
from annalake.sources.feeds import ISSUE
from annalake.sources.tables import Warehouse

ROUTING_MODEL = "ticket_routing"
NUM_HASH_FEATURES = 2**15

# Tokenize the full title and description into letter sequences. Uppercasing first case-folds letters such as U+00DF.
TOKENIZE_EXPR = r"regexp_extract_all(lower(upper(concat_ws(' ', title, description))), r'\p{L}+', 0)"


def fit_routing_model(train_df: DataFrame) -> PipelineModel:
    """Train naive Bayes on ``title``, ``description`` and ``label``; the model adds a ``predicted`` column.

    Term frequencies are binary, so a pasted log cannot dominate the features. Training only sums integers,
    so it takes a single pass and produces the same model regardless of partitioning.
    """
    indexer = StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        SQLTransformer(statement=f"SELECT *, {TOKENIZE_EXPR} AS words FROM __THIS__"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="label_index", smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


def issue_service_routing(
    spark: SparkSession,
    source: str,
    years: Years = BUSINESS_YEARS,
    folder: str | None = None,
) -> DataFrame:
    """Train and save a model on labelled tickets opened before the final year, then classify all other tickets.

    ``label`` is the ticket's ``service`` value, trimmed and lowercased.
    """
    tickets_df = materialize(
        get_latest_tickets(ISSUE.read(spark, source)).selectExpr(
            "issue_nkey",
            "title",
            "description",
            "lower(trim(service)) AS label",
            f"(service IS NOT NULL AND year(start_time) < {years.last}) IS TRUE AS is_example",
        )
    )
    train_df = tickets_df.filter("is_example")
    inference_df = tickets_df.filter("NOT is_example")
    if train_df.isEmpty():
        return inference_df.select(
            "issue_nkey", "label", F.lit(None).cast("string").alias("predicted")
        )
    model = fit_routing_model(train_df)
    save_model(Warehouse(spark, folder), ROUTING_MODEL, model)
    return model.transform(inference_df).select("issue_nkey", "label", "predicted")
