"""Array helpers for tasks: texts in pieces of a bounded size, their words, and hashes of word sequences.

Ragged data is kept flat. Item ``i`` owns the positions ``bounds[i]:bounds[i + 1]`` of the flat array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on this much text at a time, which bounds its memory whatever the size of its partition.
CHUNK_BYTES = 3 * 1024**2

# What a row counts for besides its text, so that very many empty texts fill a chunk too.
ROW_BYTES = 32

# The multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


class EncodedWords(NamedTuple):
    """The words of several texts, each given as its place in a list of the distinct ones."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``size`` bytes of ``text``. No text is ever cut."""
    held, room = [], size
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= ends[stop] - ends[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split at spaces and at the control characters from tab to carriage return."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.filter(is_word).dictionary_encode()
    return EncodedWords(
        lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def to_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of the strings, and their bytes one after another."""
    _, offsets, data = (wide := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """One byte string per item, holding its values as they lie in memory."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each flat position, the item that owns it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one stretch after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """The flat positions at which ``length`` words of one text begin."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position, a 64-bit hash of the ``length`` words from there on, built from two halves."""
    if length == 1:
        return hashes
    halves = window_hashes(hashes, (length + 1) // 2)
    second = halves[length // 2 :]
    mixed = halves[: len(second)] * _HASH_MULTIPLIERS[0] + second + np.uint64(length)
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(29))
