"""Corpus preprocessing: quality filtering, line dedup, near-duplicate removal, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the source folder containing the labels and
the benchmark. All stages except the last preserve the input schema. See each stage's operator for how it handles
null and empty text, null ids, ties and duplicate rows. Every stage accepts empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from annalake.llm import bpe
from annalake.llm.corpus import run_with_cleanup, read_table
from annalake.llm.decontamination import drop_contaminated
from annalake.llm.jaccard_join import drop_near_duplicates
from annalake.llm.jobs import train_quality_model, tokenizer_path
from annalake.llm.line_dedup import drop_repeated_lines
from annalake.llm.quality import drop_low_quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words as a result."""
    return drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row. Null or empty text yields no tokens."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output in the shared folder."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *filter_stages, (_, final_stage) = STAGES
        for _, stage in filter_stages:
            docs = run_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return run_with_cleanup(spark, run_stages)
