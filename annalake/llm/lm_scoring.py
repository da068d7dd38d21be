"""Score documents with a stupid-backoff n-gram model built from a whole corpus.

See Brants, Popat, Xu, Och and Dean, "Large language models in machine translation", 2007. The model is fully
distributed. For each order, documents are exploded into n-grams and joined to a count table that is partitioned
by n-gram hash (see ``totals``). The word scores are then summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm.blocks import (
    Block,
    read_blocks,
    materialize_blocks,
    build_word_blocks,
)
from annalake.llm.corpus import run_with_cleanup, select_utf8_texts
from annalake.llm.totals import (
    Entries,
    PartitionLayout,
    aggregate_across_blocks,
    read_totals,
)
from annalake.llm.words import (
    to_list_array,
    parent_indices,
    window_hashes,
    window_starts,
)
from annalake.session import materialize

_SCORE_SCHEMA = (
    "doc_id long, n_words long, log10_score double, matched_orders array<long>"
)


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``matched_orders`` and ``perplexity`` for each input row.

    Texts are split into words on ASCII whitespace, without normalization. A word's score is the count of the
    longest known n-gram ending in it, divided by the count of that n-gram's context, and multiplied by
    ``backoff`` for each longer n-gram that was unknown. An out-of-vocabulary word backs off once more, to
    1 / (N + 1), where N is the number of counted words. ``matched_orders[n]`` is the number of words scored at
    order n, with out-of-vocabulary words at index 0. N-grams are identified by 64-bit hashes and never pruned.

    Counts come from ``corpus``. If it is omitted, scoring is leave-one-out, since a row's own counts would make
    every n-gram known. Copies and duplicate rows count as other rows, so they score well.

    A null or empty text has no words, a ``log10_score`` of 0 and a null ``perplexity``. Ids, including nulls, are
    passed through. Other columns are ignored, and empty input produces an empty result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")

    def build_blocks(df: DataFrame, counted: bool, scored: bool) -> DataFrame:
        flags = {"counted": F.lit(counted), "scored": F.lit(scored)}
        return build_word_blocks(
            select_utf8_texts(df).drop("text_hash"), layout
        ).withColumns(flags)

    def compute_scores() -> DataFrame:
        blocks = build_blocks(documents, counted=corpus is None, scored=True)
        if corpus is not None:
            blocks = blocks.unionByName(
                build_blocks(corpus, counted=True, scored=False)
            )
        blocks, n_words = materialize_blocks(blocks)
        n_counted = blocks.filter("counted").agg(F.sum("n_words")).first()[0] or 0
        joined = blocks.filter("scored")
        for n in range(1, order + 1):
            counts = materialize(
                aggregate_across_blocks(
                    blocks, partial(_emit_ngram_counts, n), np.add, n_words, layout
                )
            )
            joined = joined.join(
                counts.withColumnRenamed("totals", f"counts_{n}"), "block", "left"
            )
        return joined.mapInArrow(
            partial(_score_blocks, order, backoff, n_counted), _SCORE_SCHEMA
        )

    scores = run_with_cleanup(documents.sparkSession, compute_scores)
    return scores.withColumn(
        "perplexity", F.expr("power(10, try_divide(-log10_score, n_words))")
    )


def _emit_ngram_counts(n: int, batches: Iterable[pa.RecordBatch]) -> Iterator[Entries]:
    """Yield each block's distinct n-grams and their counts, which are zero if the block is not ``counted``."""
    for block, row in read_blocks(batches):
        ngrams = window_hashes(block.hashes(), n)[window_starts(block.bounds, n)]
        keys, counts = np.unique(ngrams, return_counts=True)
        yield row["block"].as_py(), keys, counts * row["counted"].as_py()


def _counts_by_last_word(
    block: Block, n: int, totals: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 if too few words precede it."""
    starts = window_starts(block.bounds, n)
    _, ngram_indices = np.unique(
        window_hashes(block.hashes(), n)[starts], return_inverse=True
    )
    counts = np.zeros(len(block.codes), np.int64)
    counts[starts + n - 1] = totals[ngram_indices]
    if leave_one_out:
        _, pair_indices, in_doc_counts = np.unique(
            parent_indices(block.bounds)[starts] << 32 | ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        counts[starts + n - 1] -= in_doc_counts[pair_indices]
    return counts


def _score_blocks(
    order: int, backoff: float, n_counted: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, row in read_blocks(batches):
        is_counted = row["counted"].as_py()
        lengths = np.diff(block.bounds)
        doc_indices = parent_indices(block.bounds)
        context_counts = (n_counted - lengths * is_counted)[doc_indices]
        scores = 1 / (context_counts + 1)
        matched_order = np.zeros(len(doc_indices), np.int64)
        for n in range(1, order + 1):
            counts = _counts_by_last_word(
                block, n, read_totals(row[f"counts_{n}"]), is_counted
            )
            np.divide(counts, context_counts, out=scores, where=counts > 0)
            matched_order[counts > 0] = n
            context_counts = np.roll(counts, 1)
        max_order = np.minimum(
            np.arange(len(doc_indices)) - block.bounds[doc_indices] + 1, order
        )
        log_scores = np.log10(scores) + (max_order - matched_order) * math.log10(
            backoff
        )
        order_counts = np.bincount(
            doc_indices * (order + 1) + matched_order,
            minlength=len(lengths) * (order + 1),
        )
        yield pa.record_batch(
            {
                "doc_id": block.details["doc_id"],
                "n_words": lengths,
                "log10_score": np.bincount(
                    doc_indices, log_scores, len(lengths)
                ).astype(np.float64),
                "matched_orders": to_list_array(
                    np.arange(len(lengths) + 1) * (order + 1), order_counts
                ),
            }
        )
