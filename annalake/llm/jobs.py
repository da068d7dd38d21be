"""Jobs that run each operator on the tables in a source folder, using production settings.

The folder contains ``documents.parquet`` and, for the jobs that need them, ``embeddings.parquet``,
``labels.parquet`` and ``benchmark.parquet``. Where an operator returns texts or token ids, its job returns
their digests, which are small enough to store and compare across runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.llm import bpe
from annalake.llm.corpus import read_table
from annalake.llm.decontamination import find_contamination
from annalake.llm.embedding_dedup import find_near_duplicate_vectors
from annalake.llm.jaccard_join import find_near_duplicate_clusters
from annalake.llm.line_dedup import line_dedup_report
from annalake.llm.lm_scoring import score_documents
from annalake.llm.pii import PATTERN_KINDS, find_pii
from annalake.llm.quality import (
    MIN_QUALITY_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from annalake.llm.sharding import Shard, Topology, assign_shards
from annalake.llm.substring_dedup import remove_repeated_passages

TOKENIZER_FILE = "word_bpe_49k.json"

TOPOLOGY = Topology.uniform(regions=2, racks=2, shards=4)
EXPANDED_TOPOLOGY = TOPOLOGY.with_shard(Shard("region-2", "rack-0"))

# Hold out 20% of the labels from training so they can be used to evaluate the classifier.
_HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the production tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality classifier on the source's labels, excluding the holdout set."""
    train_labels = read_table(spark, source, "labels").filter(f"NOT {_HOLDOUT_FILTER}")
    return fit_quality_model(read_table(spark, source, "documents"), train_labels)


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's links and cluster, using a cosine similarity threshold of 0.93 within each label."""
    return find_near_duplicate_vectors(read_table(spark, source, "embeddings"))


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicates of earlier lines, and a digest of the text with them removed."""
    report = line_dedup_report(read_table(spark, source, "documents"))
    removed_lines_expr = "array_join(removed_lines, ',') AS removed_lines"
    return report.selectExpr(
        "doc_id",
        "n_lines",
        "n_removed",
        removed_lines_expr,
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it is in the holdout set."""
    scores = score_quality(
        read_table(spark, source, "documents"), train_quality_model(spark, source)
    )
    prediction_expr = f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted"
    count_exprs = ("n_lines", "bigint(size(bad_lines)) AS n_bad_lines")
    return scores.selectExpr(
        "doc_id",
        f"{_HOLDOUT_FILTER} AS held_out",
        "score",
        prediction_expr,
        *count_exprs,
    )


def token_digests(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    documents = read_table(spark, source, "documents")
    encoded = bpe.encode(
        documents, tokenizer_path(tokenizer_folder), packed=True, with_decoded=True
    )
    digest_exprs = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", "n_tokens", *digest_exprs)


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot across 16 shards, and its shard after adding a 17th."""
    entries = read_table(spark, source, "documents").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(entries, TOPOLOGY).withColumn(
        "grown_shard", EXPANDED_TOPOLOGY.shard_of(F.col("doc_id"))
    )


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster, using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_clusters(read_table(spark, source, "documents"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the pattern-based ones."""
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return find_pii(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({spans_template.format(f'filter(spans, span -> span.kind IN {PATTERN_KINDS})')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a stupid-backoff trigram model built from all other documents."""
    return score_documents(read_table(spark, source, "documents")).selectExpr(
        "* EXCEPT (matched_orders)",
        *(
            f"matched_orders[{n}] AS n_{name}"
            for n, name in enumerate(("unknown", "unigram", "bigram", "trigram"))
        ),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word windows, and a digest of the other words."""
    cleaned = remove_repeated_passages(read_table(spark, source, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Return the benchmark items each document matches on 13 consecutive words, with at most two substitutions."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    detail_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "to_json(`overlaps`) AS `overlaps`",
    )
    return contamination.selectExpr("doc_id", "contaminated", *detail_exprs)


JOBS = {
    job.__name__: job
    for job in (
        embedding_near_duplicates,
        repeated_lines,
        quality_scores,
        token_digests,
        shard_manifest,
        document_near_duplicates,
        personal_data,
        language_model_scores,
        repeated_passages,
        benchmark_overlaps,
    )
}
