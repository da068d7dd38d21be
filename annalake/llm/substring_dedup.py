"""Exact substring deduplication across a corpus using window doubling.

A window can only repeat if every shorter window inside it does (Karp, Miller and Rosenberg, "Rapid
identification of repeated patterns in strings, trees and arrays", 1972). The first level counts all short
windows, and each later level counts windows twice as long within the passages that have repeated so far. Only
those candidate passages are materialized, and doubling stops when none remain. Deduplication can stop at the
target window length, since every longer repeat consists of repeated windows of that length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm.blocks import (
    BLOCK_SCHEMA,
    Block,
    BlockTable,
    read_blocks,
    materialize_blocks,
    build_word_blocks,
)
from annalake.llm.corpus import (
    DOCUMENT_KEY,
    MAX_DOC_ID,
    run_with_cleanup,
    replace_document_text,
    select_utf8_texts,
    join_document_results,
)
from annalake.llm.totals import (
    Entries,
    PartitionLayout,
    aggregate_across_blocks,
    read_totals,
)
from annalake.llm.words import parent_indices, window_hashes, window_starts
from annalake.operators.combine import union_all
from annalake.session import materialize

_KEY_SCHEMA = "doc_id long, text_hash long"
_SPAN_SCHEMA = f"{_KEY_SCHEMA}, start long, end long"

# SQL expression for the ``words`` outside the ``removed`` spans.
_KEPT_WORDS = """flatten(zip_with(array_prepend(removed.end, 0L), array_append(removed.start, bigint(size(words))),
                                  (start, end) -> slice(words, int(start) + 1, int(end - start))))"""


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    first_window: int = 5,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and the deduplicated ``text`` for each input row.

    Text is split into words on ASCII whitespace, without normalization. A word is removed if it is part of
    ``window`` consecutive words that also occur earlier: in a document with a smaller id, or at an earlier offset
    in the same document. Windows are compared on the original input using 64-bit hashes. ``removed`` lists spans
    as zero-based, end-exclusive word offsets, and ``text`` joins the remaining words with single spaces.
    ``first_window`` is the maximum window length at the first level and does not affect the result.

    Null text has no words. Null ids sort last. Rows with equal ids, including duplicate rows, are not deduplicated
    against each other. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    removed_spans = _find_removed_spans(documents, window, first_window, layout)
    tokenized = join_document_results(
        documents.select("doc_id", "text"), removed_spans
    ).selectExpr(
        "doc_id",
        r"array_remove(split(coalesce(document.text, ''), '\\s'), '') AS words",
        "coalesce(removed, array()) AS removed",
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed",
        "removed",
        f"array_join({_KEPT_WORDS}, ' ') AS text",
    )


def drop_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    first_window: int = 5,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove the same words as ``remove_repeated_passages``, preserving all columns of ``documents``.

    Each word is removed with its trailing whitespace. Other whitespace is kept to preserve lines and paragraphs.
    Documents with every word removed are dropped. Those with none removed are unchanged, even if null or empty.
    """
    joined = join_document_results(
        documents, _find_removed_spans(documents, window, first_window, layout)
    )
    tokenized = joined.withColumn(
        "words",
        F.expr(r"regexp_extract_all(nvl2(removed, document.text, ''), r'\S+\s*', 0)"),
    )
    remaining_text = rf"concat(regexp_extract(document.text, r'\A\s*', 0), array_join({_KEPT_WORDS}, ''))"
    has_words_left = (
        "removed IS NULL OR removed[0].end - removed[0].start < size(words)"
    )
    cleaned = tokenized.filter(has_words_left).withColumn(
        "rest", F.expr(f"nvl2(removed, {remaining_text}, document.text)")
    )
    return replace_document_text(cleaned, "rest")


def find_longest_repeats(
    documents: DataFrame,
    first_window: int = 5,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Return ``doc_id`` and the longest ``window`` length that repeats in the corpus for each input row.

    The length doubles from ``first_window`` until nothing repeats, showing what each window size would remove.
    ``window`` is 0 if there are no repeats, including for null or empty text. Duplicate rows count as repeats of
    each other, and ids are preserved.
    """
    if first_window < 1:
        raise ValueError("a window needs at least one word")

    def compute_max_windows() -> DataFrame:
        lengths = (first_window << level for level in count())
        full_texts, *repeated = _levels(documents, lengths, layout, keeps_short=True)
        doc_keys_by_level = [
            passages.rows.mapInArrow(_emit_document_keys, _KEY_SCHEMA).withColumn(
                "window", F.lit(first_window << level)
            )
            for level, passages in enumerate(
                repeated or [BlockTable(full_texts.rows.limit(0), 0)]
            )
        ]
        return (
            union_all(doc_keys_by_level)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.expr("max(window) AS window"))
        )

    joined = join_document_results(
        documents.select("doc_id", "text"),
        run_with_cleanup(documents.sparkSession, compute_max_windows),
    )
    return joined.selectExpr("doc_id", "coalesce(window, 0) AS window")


def _find_removed_spans(
    documents: DataFrame, window: int, first_window: int, layout: PartitionLayout
) -> DataFrame:
    """Return the sorted ``removed`` spans for each affected document. Spans are never overlapping or adjacent."""
    if min(window, first_window) < 1:
        raise ValueError("a window needs at least one word")
    lengths = [window]
    while lengths[0] > first_window:
        lengths.insert(0, (lengths[0] + 1) // 2)

    def compute_spans() -> DataFrame:
        *_, passages = _levels(documents, lengths, layout)
        with_min_doc_ids = _with_totals(
            passages, partial(_emit_min_doc_ids, window), np.minimum, layout
        )
        spans = with_min_doc_ids.mapInArrow(
            partial(_emit_duplicate_spans, window), _SPAN_SCHEMA
        )
        return spans.groupBy(*DOCUMENT_KEY).agg(
            F.expr("sort_array(collect_set(struct(start, end))) AS removed")
        )

    return run_with_cleanup(documents.sparkSession, compute_spans)


def _levels(
    documents: DataFrame,
    lengths: Iterable[int],
    layout: PartitionLayout,
    keeps_short: bool = False,
) -> Iterator[BlockTable]:
    """Yield candidate passages for each window length, starting with the full texts and stopping when none remain.

    Repeated passages shorter than the next window are pruned unless ``keeps_short`` is set.
    """
    full_texts = select_utf8_texts(documents).selectExpr(
        "*", "monotonically_increasing_id() AS row", "0L AS start"
    )
    yield (passages := materialize_blocks(build_word_blocks(full_texts, layout)))
    for length, next_length in pairwise(lengths):
        if not passages.n_words:
            return
        with_counts = _with_totals(
            passages, partial(_emit_window_counts, length), np.add, layout
        )
        prune = partial(
            _prune_to_repeated_spans, length, length if keeps_short else next_length
        )
        yield (
            passages := materialize_blocks(with_counts.mapInArrow(prune, BLOCK_SCHEMA))
        )


def _emit_document_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (block.details.select(DOCUMENT_KEY) for block, _ in read_blocks(batches))


def _with_totals(
    passages: BlockTable,
    emit_entries: partial,
    aggregate: np.ufunc,
    layout: PartitionLayout,
) -> DataFrame:
    totals = materialize(
        aggregate_across_blocks(
            passages.rows, emit_entries, aggregate, passages.n_words, layout
        )
    )
    return passages.rows.join(totals, "block")


def _hash_block_windows(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and hashes of the block's windows."""
    starts = window_starts(block.bounds, length)
    return starts, window_hashes(block.hashes(), length)[starts]


def _emit_window_counts(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Entries]:
    for block, row in read_blocks(batches):
        yield row["block"].as_py(), *np.unique(
            _hash_block_windows(block, length)[1], return_counts=True
        )


def _prune_to_repeated_spans(
    length: int, fewest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune each block to the spans of at least ``fewest`` words in which every window repeats."""
    for block, row in read_blocks(batches):
        starts, hashes = _hash_block_windows(block, length)
        starts = starts[
            read_totals(row["totals"])[np.unique(hashes, return_inverse=True)[1]] > 1
        ]
        passage_indices = parent_indices(block.bounds)[starts]
        first, last = _find_runs(passage_indices, starts, 1)
        sizes = starts[last] - starts[first] + length
        first = first[sizes >= fewest]
        sizes = sizes[sizes >= fewest]
        if len(first):
            yield block.excerpts(
                _offset_passage_starts(block, passage_indices[first], starts[first]),
                starts[first],
                sizes,
            ).to_row()


def _emit_min_doc_ids(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Entries]:
    """Yield each block's distinct window hashes with the minimum ``doc_id`` per hash within that block."""
    for block, row in read_blocks(batches):
        starts, hashes = _hash_block_windows(block, length)
        keys, key_indices = np.unique(hashes, return_inverse=True)
        min_doc_ids = np.full(len(keys), MAX_DOC_ID)
        np.minimum.at(
            min_doc_ids,
            key_indices,
            block.details["doc_id"]
            .fill_null(MAX_DOC_ID)
            .to_numpy()[parent_indices(block.bounds)[starts]],
        )
        yield row["block"].as_py(), keys, min_doc_ids


def _emit_duplicate_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each document that are covered by windows with an earlier occurrence."""
    for block, row in read_blocks(batches):
        starts, hashes = _hash_block_windows(block, length)
        key_indices = np.unique(hashes, return_inverse=True)[1]
        occurrences = _offset_passage_starts(
            block, parent_indices(block.bounds)[starts], starts
        )
        doc_indices = np.cumsum(np.diff(occurrences["row"].to_numpy(), prepend=-1) != 0)
        is_first = np.zeros(len(key_indices), bool)
        is_first[np.unique(doc_indices << 32 | key_indices, return_index=True)[1]] = (
            True
        )
        is_first &= (
            occurrences["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
            == read_totals(row["totals"])[key_indices]
        )
        duplicates = occurrences.filter(~is_first)
        first, last = _find_runs(
            duplicates["row"].to_numpy(), duplicates["start"].to_numpy(), length
        )
        spans = duplicates.take(first).select([*DOCUMENT_KEY, "start"])
        yield spans.append_column(
            "end", pa.array(duplicates["start"].to_numpy()[last] + length)
        )


def _offset_passage_starts(
    block: Block, passage_indices: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Return passage metadata with ``start`` set to the document offset of each block-relative position."""
    details = block.details.take(passage_indices)
    doc_offsets = (
        details["start"].to_numpy() + positions - block.bounds[passage_indices]
    )
    return details.drop_columns("start").append_column("start", pa.array(doc_offsets))


def _find_runs(
    group_ids: np.ndarray, positions: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of positions in the same group at most ``max_gap`` apart."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (np.diff(group_ids) != 0) | (np.diff(positions) > max_gap)
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))
