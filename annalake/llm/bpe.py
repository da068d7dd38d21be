"""Byte-pair encoding (BPE) and decoding, with words split at boundaries that no merge can cross.

If two bytes are never adjacent in any token, no merge can join them. Splitting words between all such pairs
yields fragments that can be encoded independently and concatenated. Fragments are shorter and repeat more often
than words, and each distinct fragment is encoded once per chunk of text.

The tokenizer is a byte-level BPE model in the JSON format of the ``tokenizers`` library. Token ids match that
library's output without added special tokens, truncation or padding; the merges are implemented in this module.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from annalake.llm.corpus import select_utf8_texts
from annalake.llm.pieces import UNICODE_TO_BYTE, PreTokenizer
from annalake.llm.words import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_offsets_and_bytes,
    rebatch_by_size,
    parent_indices,
    concat_ranges,
)

# A symbol is a byte value, plus this offset if the byte ends a word and the vocabulary has an end-of-word suffix.
WORD_END = 256

# Fragments of up to this many bytes use the vectorized merge; longer ones are merged individually with a heap.
SHORT_FRAGMENT = 48

# Texts are decoded in slices of about this many tokens.
TOKENS_PER_SLICE = 2**20

RaggedArray = tuple[np.ndarray, np.ndarray]


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize ``documents``, returning ``doc_id``, ``n_tokens`` and ``token_ids`` for each input row.

    ``tokenizer_path`` points to the JSON file, which is only read on the driver. Token ids are returned as an
    array or, if ``packed``, as a binary value of little-endian unsigned 32-bit integers. ``with_decoded`` adds a
    ``decoded`` column in the same pass, showing how much of the text survives a round trip. Special tokens that
    appear literally in the text are mapped to their ids.

    Null text is treated as empty and has no tokens. Rows are processed independently, so null ids and duplicate
    rows pass through. Other columns are ignored, and empty input produces an empty result.
    """
    get_codec = _broadcast_codec(documents, tokenizer_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for chunk in rebatch_by_size(batches):
            offsets, ids = codec.encode(chunk["text"])
            token_ids = (
                to_binary_array(offsets, ids.astype("<u4"))
                if packed
                else to_list_array(offsets, ids)
            )
            decoded = {"decoded": codec.decode(offsets, ids)} if with_decoded else {}
            encoded = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "token_ids": token_ids,
            }
            yield pa.record_batch(encoded | decoded)

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return (
        select_utf8_texts(documents)
        .drop("text_hash")
        .mapInArrow(encode_batches, schema + ", decoded string" * with_decoded)
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed or unpacked ``token_ids``, returning ``doc_id`` and ``text`` for each input row.

    Special tokens are kept. If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown
    ids are skipped, and a null ``token_ids`` value decodes to an empty string.
    """
    get_codec = _broadcast_codec(encoded, tokenizer_path)
    packed = encoded.schema["token_ids"].dataType == BinaryType()

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in batches:
            if packed:
                offsets, data = to_offsets_and_bytes(batch["token_ids"])
                offsets, ids = offsets // 4, data.view("<u4")
            else:
                offsets = lengths_to_offsets(
                    pc.list_value_length(batch["token_ids"]).to_numpy()
                )
                ids = batch["token_ids"].flatten().to_numpy()
            for row_indices in np.split(
                np.arange(len(batch)),
                np.flatnonzero(np.diff(offsets[:-1] // TOKENS_PER_SLICE)) + 1,
            ):
                texts = codec.decode(*_gather_ragged((offsets, ids), row_indices))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(row_indices), "text": texts}
                )

    token_ids_col = F.expr(
        "coalesce(token_ids, X'')"
        if packed
        else "array_compact(coalesce(token_ids, array()))"
    )
    rows = encoded.select(
        F.col("doc_id").cast("long"), token_ids_col.alias("token_ids")
    )
    return rows.mapInArrow(decode_batches, "doc_id long, text string")


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Callable[[], Codec]:
    """Build and broadcast the lookup tables once, and return a codec factory. The tables are vocabulary-sized."""
    broadcast_tables = df.sparkSession.sparkContext.broadcast(
        build_codec_tables(json.loads(Path(tokenizer_path).read_text("utf-8")))
    )
    return lambda: Codec(**broadcast_tables.value)


def build_codec_tables(tokenizer_config: dict) -> dict:
    """Build the ``Codec`` constructor arguments for a tokenizer, as plain data."""
    model = tokenizer_config["model"]
    decoder = (tokenizer_config["decoder"] or {}).get("type")
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or decoder not in (None, "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    added_tokens = {
        token["content"]: token["id"] for token in tokenizer_config["added_tokens"]
    }

    joinable = np.zeros((2 * WORD_END, 2 * WORD_END), bool)
    for token in vocab.keys() - added_tokens.keys():
        symbols = [UNICODE_TO_BYTE[char] for char in token.removesuffix(suffix)]
        if suffix and token.endswith(suffix):
            symbols[-1] += WORD_END
        joinable[symbols[:-1], symbols[1:]] = True

    token_bytes = [None] * (max((vocab | added_tokens).values()) + 1)
    for token, token_id in (vocab | added_tokens).items():
        token_bytes[token_id] = (
            bytes(map(UNICODE_TO_BYTE.get, token))
            if decoder and token not in added_tokens
            else token.encode()
        )
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    alphabet = sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
    return {
        "splitting": PreTokenizer.settings(tokenizer_config),
        "symbol_ids": np.array(
            [vocab[char + ending] for ending in ("", suffix) for char in alphabet],
            np.int32,
        ),
        "marks_ends": bool(suffix),
        "joinable": joinable,
        "merges": np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        ).reshape(-1, 3),
        "spellings": pa.array(token_bytes, pa.binary()),
        "separator": b"" if decoder else b" ",
    }


class Codec:
    """BPE encoder and decoder for a chunk of texts. Encodings are ragged arrays of text offsets and token ids."""

    def __init__(
        self,
        splitting: dict,
        symbol_ids: np.ndarray,
        marks_ends: bool,
        joinable: np.ndarray,
        merges: np.ndarray,
        spellings: pa.Array,
        separator: bytes,
    ):
        self._splitter = PreTokenizer(splitting)
        self._symbol_ids = symbol_ids
        self._marks_ends = marks_ends
        self._joinable = joinable
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2]
        self._spellings = spellings
        self._separator = separator

    def encode(self, texts: pa.Array) -> RaggedArray:
        pretokenized = self._splitter.split(texts)
        piece_offsets, fragments = self.fragments(pretokenized.pieces)
        dict_encoded = fragments.dictionary_encode()
        offsets, symbols = to_offsets_and_bytes(dict_encoded.dictionary)
        merged = self._merge(offsets // 2, self._symbol_ids[symbols.view(np.uint16)])
        offsets, ids = _gather_ragged(
            merged, dict_encoded.indices.to_numpy(), piece_offsets
        )
        special_ids = np.array(self._splitter.special_ids, np.int32)
        pieces = np.append(
            offsets, len(ids) + 1 + np.arange(len(special_ids))
        ), np.append(ids, special_ids)
        return _gather_ragged(
            _gather_ragged(pieces, pretokenized.word_pieces, pretokenized.word_bounds),
            pretokenized.text_words,
            pretokenized.text_bounds,
        )

    def fragments(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Split pieces at unmergeable boundaries. Return per-piece offsets and the fragments as 16-bit symbols."""
        offsets, data = to_offsets_and_bytes(pieces)
        symbols = data.astype(np.uint16)
        symbols[offsets[1:] - 1] += WORD_END * self._marks_ends
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[symbols[:-1], symbols[1:]]
        is_boundary[offsets] = True
        return lengths_to_offsets(is_boundary)[offsets], to_binary_array(
            np.flatnonzero(is_boundary), symbols
        )

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        joined = pc.binary_join(
            to_list_array(offsets, tokens.drop_null()), pa.scalar(self._separator)
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _merge(self, offsets: np.ndarray, ids: np.ndarray) -> RaggedArray:
        """Apply BPE merges. Each round merges the best pair, if any, of every short fragment (leftmost on ties)."""
        lengths = np.diff(offsets)
        fragment_indices = parent_indices(offsets)
        finished = [(fragment_indices[:0], ids[:0])]
        for long_index in np.flatnonzero(lengths > SHORT_FRAGMENT):
            merged = self._merge_long(
                ids[offsets[long_index] : offsets[long_index + 1]].tolist()
            )
            finished.append(
                (np.full(len(merged), long_index), np.array(merged, np.int32))
            )
        is_active = (lengths <= SHORT_FRAGMENT)[fragment_indices]
        while is_active.any():
            fragment_indices = fragment_indices[is_active]
            ids = ids[is_active]
            starts = np.flatnonzero(np.diff(fragment_indices, prepend=-1))
            ranks = self._pairs.get_indexer(
                ids.astype(np.int64) << 32 | np.roll(ids, -1)
            )
            ranks[starts - 1] = -1
            ranks[ranks < 0] = len(self._pairs)
            best_merges = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_merges >> 32 < len(self._pairs)
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished.append((fragment_indices[~is_active], ids[~is_active]))
            left = best_merges[can_merge] & 0xFFFFFFFF
            ids[left], is_active[left + 1] = self._merged[ranks[left]], False
        fragment_indices, ids = map(np.concatenate, zip(*finished))
        return (
            lengths_to_offsets(np.bincount(fragment_indices, minlength=len(lengths))),
            ids[np.argsort(fragment_indices, kind="stable")],
        )

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply the same merges on a linked list in O(n log n). Id -1 marks removed symbols and the list end."""
        ids.append(-1)
        next_index = list(range(1, len(ids) + 1))
        prev_index = list(range(-1, len(ids) - 1))
        heap = []

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and (pair := ids[left] << 32 | ids[next_index[left]]) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(pair), left, pair))

        for position in range(len(ids) - 2):
            push_candidate(position)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if pair == ids[left] << 32 | ids[right := next_index[left]]:
                ids[left], ids[right] = int(self._merged[rank]), -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return [token_id for token_id in ids if token_id >= 0]


def _gather_ragged(
    items: RaggedArray,
    indices: np.ndarray,
    group_offsets: np.ndarray | slice = slice(None),
) -> RaggedArray:
    """Gather the items at ``indices``, concatenating the items of each group if ``group_offsets`` is given."""
    offsets, values = items
    lengths = np.diff(offsets)[indices]
    return (
        lengths_to_offsets(lengths)[group_offsets],
        values[concat_ranges(offsets[indices], lengths)],
    )
