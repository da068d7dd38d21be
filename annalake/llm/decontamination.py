"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words selected by a fixed mask and ignores those in its gaps (Ma, Tromp and Li,
"PatternHunter", 2002). The masks are chosen so that at least one still matches wherever the allowed substitutions
fall in a window (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005). The two tables are joined
on their seeds, and each hit is verified by comparing the surrounding words.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm.corpus import (
    DOCUMENT_KEY,
    run_with_cleanup,
    select_utf8_texts,
    restore_document_columns,
    join_document_results,
)
from annalake.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    to_offsets_and_bytes,
    rebatch_by_size,
    hash_strings,
    split_words,
)
from annalake.session import materialize

# Characters that are stripped from both ends of a word.
PUNCTUATION = string.punctuation + "¡«»¿–—‘’‚“”„…"

# Number of 64-bit cells in the Bloom filter of benchmark seeds (8 MB, regardless of benchmark size).
# It only prunes non-matching training seeds before the shuffle; as it saturates, more of them reach the join.
BLOOM_FILTER_CELLS = 2**20

HITS_PER_BATCH = 50_000

_SEED_SCHEMA = (
    "doc_id long, text_hash long, n_words long, position long, seed long, around binary"
)
_OVERLAP_SCHEMA = "doc_id long, text_hash long, item_id long, start long, end long"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words of a benchmark item, with up to ``substitutions`` replaced.

    Items shorter than the window must match exactly and in full. Items with fewer than ``shortest_item`` words
    are ignored as common phrases. In a mask, ``#`` marks a hashed word and ``-`` an ignored one.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("####-##", "###--#-##")

    def __post_init__(self) -> None:
        mask_placements = [
            {shift + offset for offset, char in enumerate(mask) if char == "#"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced_positions in combinations(range(self.window), self.substitutions):
            if not any(
                hashed_positions.isdisjoint(replaced_positions)
                for hashed_positions in mask_placements
            ):
                raise ValueError(
                    f"the masks miss a window whose words {replaced_positions} are replaced"
                )
        if self.shortest_item < min(map(len, self.masks)):
            raise ValueError("no mask fits into the shortest item")

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``overlaps`` for each row of ``documents``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is split on ASCII whitespace, and words are
    lowercased and stripped of surrounding punctuation; punctuation-only tokens are dropped. Every overlap that
    satisfies ``rule`` is found. For each item, ``overlaps`` holds the zero-based, end-exclusive span from the
    document's first overlapping word to its last.

    Null or empty text on either side never matches. Ids, including nulls, are only passed through, and
    duplicate rows get the same result. Other columns are ignored. An empty benchmark flags no documents,
    and an empty document table produces an empty result.
    """
    joined = join_document_results(
        documents.select("doc_id", "text"), _find_overlaps(documents, benchmark, rule)
    )
    return joined.selectExpr(
        "doc_id",
        "`overlaps` IS NOT NULL AS contaminated",
        "coalesce(`overlaps`.item_id, array()) AS item_ids",
        "coalesce(`overlaps`, array()) AS `overlaps`",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all input columns."""
    return restore_document_columns(
        join_document_results(
            documents,
            _find_overlaps(documents, benchmark, rule).select(*DOCUMENT_KEY),
            "left_anti",
        )
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    def run_pipeline() -> DataFrame:
        items = select_utf8_texts(benchmark.selectExpr("item_id AS doc_id", "text"))
        benchmark_seeds = items.mapInArrow(
            partial(_extract_seeds, rule, None), _SEED_SCHEMA
        ).selectExpr(
            "seed",
            "doc_id AS item_id",
            "n_words AS item_words",
            "around AS item_around",
        )
        benchmark_seeds = materialize(benchmark_seeds.distinct())
        training_seeds = select_utf8_texts(documents).mapInArrow(
            partial(_extract_seeds, rule, _build_bloom_filter(benchmark_seeds)),
            _SEED_SCHEMA,
        )
        verified_hits = training_seeds.join(benchmark_seeds, "seed").mapInArrow(
            partial(_verify_hits, rule), _OVERLAP_SCHEMA
        )
        spans = verified_hits.groupBy(*DOCUMENT_KEY, "item_id").agg(
            F.expr("min(start) AS start"), F.expr("max(end) AS end")
        )
        sorted_overlaps = F.expr(
            "sort_array(collect_list(struct(item_id, start, end)))"
        )
        return spans.groupBy(*DOCUMENT_KEY).agg(sorted_overlaps.alias("overlaps"))

    return run_with_cleanup(documents.sparkSession, run_pipeline)


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Aggregate a Bloom filter on the executors and broadcast it. Each seed sets two bits in one cell."""
    bitmask_expr = (
        "shiftleft(1L, int(seed >> 20 & 63)) | shiftleft(1L, int(seed >> 26 & 63))"
    )
    nonzero_cells = seeds.groupBy(
        F.expr(f"seed >> 32 & {BLOOM_FILTER_CELLS - 1} AS cell")
    ).agg(F.expr(f"bit_or({bitmask_expr}) AS bits"))
    nonzero_cells = nonzero_cells.toArrow()
    cells = np.zeros(BLOOM_FILTER_CELLS, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(cells)


def _probe_bloom_filter(cells: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    cell = cells[seeds >> 32 & BLOOM_FILTER_CELLS - 1]
    return np.flatnonzero(cell >> (seeds >> 20 & 63) & cell >> (seeds >> 26 & 63) & 1)


def _extract_seeds(
    rule: OverlapRule, wanted: Broadcast | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds, with context word hashes in ``around``, zero-padded outside the text."""
    for chunk in rebatch_by_size(batches):
        words = split_words(chunk["text"])
        normalized_vocab = pc.utf8_lower(pc.utf8_trim(words.vocabulary, PUNCTUATION))
        is_word = (pc.binary_length(normalized_vocab).to_numpy() > 0)[words.codes]
        hashes = hash_strings(normalized_vocab)[words.codes[is_word]]
        offsets = lengths_to_offsets(is_word)[words.bounds]
        for mask in rule.masks:
            seeds = _masked_hashes(hashes, mask)
            candidates = (
                np.arange(len(seeds))
                if wanted is None
                else _probe_bloom_filter(wanted.value, seeds)
            )
            for starts in np.array_split(
                candidates, len(candidates) // HITS_PER_BATCH + 1
            ):
                text_indices = np.searchsorted(offsets, starts, "right") - 1
                mask_fits = starts + len(mask) <= offsets[text_indices + 1]
                starts, text_indices = starts[mask_fits], text_indices[mask_fits]
                context_indices = starts[:, None] + np.arange(-rule.lead, rule.window)
                in_text = (context_indices >= offsets[text_indices, None]) & (
                    context_indices < offsets[text_indices + 1, None]
                )
                context_hashes = hashes.take(context_indices, mode="clip") * in_text
                seed_columns = {
                    "n_words": np.diff(offsets)[text_indices],
                    "position": starts - offsets[text_indices],
                    "seed": seeds[starts],
                    "around": to_binary_array(
                        np.arange(len(starts) + 1) * context_indices.shape[1],
                        context_hashes.ravel(),
                    ),
                }
                yield pa.record_batch(
                    {name: chunk[name].take(text_indices) for name in DOCUMENT_KEY}
                    | seed_columns
                )


def _masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at each position: the sum of the masked word hashes, weighted per mask offset."""
    seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    multipliers = hash_strings(
        pa.array([f"{mask} {offset}" for offset in range(len(mask))])
    ) | np.uint64(1)
    for offset, char in enumerate(mask):
        if char == "#":
            seeds += hashes[offset : offset + len(seeds)] * multipliers[offset]
    return seeds.view(np.int64)


def _verify_hits(
    rule: OverlapRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the seed hits that satisfy ``rule`` and yield the word span of each overlap in the document."""
    for hits in batches:
        context_buffers = (
            to_offsets_and_bytes(hits[name])[1] for name in ("around", "item_around")
        )
        doc_context, item_context = (
            buffer.view(np.uint64).reshape(-1, rule.lead + rule.window)
            for buffer in context_buffers
        )
        both_present = (doc_context != 0) & (item_context != 0)
        item_lengths = hits["item_words"].to_numpy()
        word_matches = both_present & (doc_context == item_context)
        window_matches = sliding_window_view(both_present, rule.window, axis=1).all(
            axis=2
        )
        window_matches &= (
            sliding_window_view(word_matches, rule.window, axis=1).sum(axis=2)
            >= rule.window - rule.substitutions
        )
        is_short_item_match = (
            (rule.shortest_item <= item_lengths)
            & (item_lengths < rule.window)
            & (word_matches.sum(axis=1) == item_lengths)
        )
        context_start = hits["position"].to_numpy() - rule.lead
        start = context_start + np.where(
            is_short_item_match,
            word_matches.argmax(axis=1),
            window_matches.argmax(axis=1),
        )
        end = np.where(
            is_short_item_match,
            start + item_lengths,
            context_start
            + doc_context.shape[1]
            - window_matches[:, ::-1].argmax(axis=1),
        )
        spans = {name: hits[name] for name in (*DOCUMENT_KEY, "item_id")} | {
            "start": start,
            "end": end,
        }
        yield pa.record_batch(spans).filter(
            is_short_item_match | window_matches.any(axis=1)
        )
