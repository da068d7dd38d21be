"""The document schema shared by the operators, and helpers for joining their results back to the documents.

A document table has an integer ``doc_id`` and a ``text`` column. Both are nullable, ids need not be unique, and
additional columns may have any name. Null text is treated as empty. The document key is the id plus a hash of
the text, so rows that share only an id never receive each other's results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from annalake.operators.combine import null_safe_join
from annalake.session import materialize_and_cleanup

DOCUMENT_KEY = ("doc_id", "text_hash")

# Where document order matters, null ids sort last.
MAX_DOC_ID = 2**63 - 1

# Text that is safe to pass to Python: never null, with replacement characters for invalid UTF-8 bytes.
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"

_KEY_COLUMNS = (
    "CAST(doc_id AS BIGINT) AS doc_id",
    "xxhash64(coalesce(text, '')) AS text_hash",
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the document key and ``text``, replacing null text with an empty string."""
    return documents.selectExpr(*_KEY_COLUMNS, "coalesce(text, '') AS text")


def select_utf8_texts(documents: DataFrame) -> DataFrame:
    """Like ``select_keyed_texts``, but also replace invalid UTF-8 so the text is safe to pass to Python."""
    return documents.selectExpr(*_KEY_COLUMNS, f"{VALID_TEXT} AS text")


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must be unique per document key, to the documents.

    The original columns are nested in the ``document`` struct to avoid column name collisions.
    """
    keyed_documents = documents.selectExpr("struct(*) AS document", *_KEY_COLUMNS)
    return null_safe_join(keyed_documents, results, DOCUMENT_KEY, how)


def restore_document_columns(joined: DataFrame) -> DataFrame:
    """Select the original document columns from the output of ``join_document_results``."""
    return joined.select("document.*")


def replace_document_text(joined: DataFrame, text_column: str) -> DataFrame:
    """Like ``restore_document_columns``, but replace ``text`` with the values of ``text_column``.

    An int or bigint ``n_chars`` column is recomputed where the text changed. Other types are left unchanged.
    """
    document = F.col("document").withField("text", F.col(text_column))
    document_schema = joined.schema["document"].dataType
    if "n_chars" in document_schema.names and document_schema["n_chars"].dataType in (
        IntegerType(),
        LongType(),
    ):
        is_unchanged = F.col(text_column).eqNullSafe(F.col("document.text"))
        document = document.withField(
            "n_chars",
            F.when(is_unchanged, F.col("document.n_chars")).otherwise(
                F.length(text_column)
            ),
        )
    return restore_document_columns(joined.select(document.alias("document")))


def run_with_cleanup(
    spark: SparkSession, pipeline: Callable[[], DataFrame]
) -> DataFrame:
    """Run a pipeline that materializes intermediate tables, keeping only its final result on disk.

    Once a step's output is in shared storage, retries don't need its shuffle files, so Spark drops them eagerly.
    """
    with setting(spark, _SHUFFLE_CLEANUP, "true"):
        return materialize_and_cleanup(spark, pipeline)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
